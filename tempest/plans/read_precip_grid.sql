-- read_precip_grid: DuckDB check over the raw tables.
SELECT date, latitude, longitude,
       CASE WHEN precipitation_mm < 0 THEN NULL ELSE precipitation_mm END AS precipitation_mm
FROM precip_grid
