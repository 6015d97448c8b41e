-- complete_rain_series: DuckDB check over the raw tables.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, '[0-9]{8}')
                THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS parsed_date
    FROM observations
),
clean AS (
    SELECT station_id, parsed_date AS date, element, value, mflag, qflag, sflag, obs_time,
           CAST(year(parsed_date) AS INTEGER) AS year,
           CAST(month(parsed_date) AS INTEGER) AS month,
           CASE WHEN element IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW', 'SNWD')
                THEN CAST(value AS DOUBLE) / 10.0
                ELSE CAST(value AS DOUBLE) END AS value_converted,
           (qflag IS NULL OR qflag = '') AS quality_passed
    FROM parsed
),
stations AS (
    SELECT trim(substr(line, 1, 11), ' ') AS station_id,
           CASE WHEN regexp_full_match(trim(substr(line, 13, 8), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(substr(line, 13, 8), ' ') AS DOUBLE) END AS latitude,
           CASE WHEN regexp_full_match(trim(substr(line, 22, 9), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(substr(line, 22, 9), ' ') AS DOUBLE) END AS longitude,
           CASE WHEN regexp_full_match(trim(substr(line, 32, 6), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(substr(line, 32, 6), ' ') AS DOUBLE) END AS elevation,
           trim(substr(line, 39, 2), ' ') AS state,
           trim(substr(line, 42, 30), ' ') AS name,
           trim(substr(line, 73, 3), ' ') AS gsn_flag,
           trim(substr(line, 77, 3), ' ') AS hcn_flag,
           trim(substr(line, 81, 5), ' ') AS wmo_id
    FROM station_lines
),
pick AS (
    SELECT station_id, date, element, value_converted,
           row_number() OVER (PARTITION BY station_id, date, element
                              ORDER BY quality_passed DESC, value ASC NULLS LAST) AS pref
    FROM clean
    WHERE station_id IS NOT NULL AND date IS NOT NULL
),
day_values AS (
    SELECT station_id, date,
           max(CASE WHEN element = 'TMAX' AND pref = 1 THEN value_converted END) AS tmax,
           max(CASE WHEN element = 'TMIN' AND pref = 1 THEN value_converted END) AS tmin,
           max(CASE WHEN element = 'PRCP' AND pref = 1 THEN value_converted END) AS prcp
    FROM pick GROUP BY station_id, date
),
days AS (
    SELECT d.station_id, d.date, c.latitude, c.longitude, d.tmax, d.tmin, d.prcp
    FROM day_values d
    LEFT JOIN (SELECT DISTINCT station_id, latitude, longitude FROM stations) c ON d.station_id = c.station_id
),
cells AS (SELECT DISTINCT latitude AS cell_latitude, longitude AS cell_longitude FROM precip_grid),
pairs AS (
    SELECT p.latitude, p.longitude, cell_latitude, cell_longitude,
           2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(cell_latitude - p.latitude) / 2), 2)
               + cos(radians(p.latitude)) * cos(radians(cell_latitude)) * pow(sin(radians(cell_longitude - p.longitude) / 2), 2)))) AS distance_km
    FROM (SELECT DISTINCT latitude, longitude FROM days WHERE latitude IS NOT NULL AND longitude IS NOT NULL) p, cells
),
nearest AS (
    SELECT * FROM (SELECT *, min(distance_km) OVER (PARTITION BY latitude, longitude) AS least_km FROM pairs)
    WHERE distance_km <= least_km + 0.001
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY cell_latitude, cell_longitude) = 1
),
rain AS (
    SELECT latitude AS cell_latitude, longitude AS cell_longitude, date, min(precipitation_mm) AS grid_mm
    FROM precip_grid WHERE precipitation_mm >= 0 GROUP BY ALL
),
inside AS (SELECT * FROM days WHERE latitude BETWEEN -35 AND 37 AND longitude BETWEEN -18 AND 52),
spans AS (SELECT station_id, latitude, longitude, min(date) AS first_date, max(date) AS last_date FROM inside GROUP BY ALL),
gauge AS (SELECT station_id, latitude, longitude, date, prcp FROM inside WHERE prcp >= 0),
grid AS (
    SELECT s.station_id, s.latitude, s.longitude, r.date, r.grid_mm
    FROM spans s JOIN nearest n ON s.latitude = n.latitude AND s.longitude = n.longitude
    JOIN rain r ON r.cell_latitude = n.cell_latitude AND r.cell_longitude = n.cell_longitude
    WHERE r.date BETWEEN s.first_date AND s.last_date
)
SELECT station_id, latitude, longitude, date, coalesce(prcp, grid_mm) AS rainfall_mm,
       CASE WHEN prcp IS NOT NULL THEN 'gauge' ELSE 'grid' END AS source
FROM gauge FULL JOIN grid USING (station_id, latitude, longitude, date)
