-- annual_climate_extremes: DuckDB check over the raw tables.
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
readings AS (
    SELECT station_id, date, year, element, min(value_converted) AS v
    FROM clean
    WHERE quality_passed AND station_id IS NOT NULL AND date IS NOT NULL AND value_converted IS NOT NULL
      AND ((element IN ('TMAX', 'TMIN') AND value_converted BETWEEN -90 AND 60) OR (element = 'PRCP' AND value_converted >= 0))
    GROUP BY ALL
),
rain AS (SELECT station_id, date, year, v, v >= 1.0 AS wet FROM readings WHERE element = 'PRCP'),
five AS (
    SELECT a.station_id, a.year, a.date, sum(b.v) AS total
    FROM rain a JOIN rain b ON a.station_id = b.station_id AND a.year = b.year AND b.date BETWEEN a.date - 4 AND a.date
    GROUP BY ALL HAVING count(*) = 5
),
runs AS (
    SELECT station_id, year, wet, count(*) AS days
    FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY station_id, year, wet ORDER BY date) AS INTEGER) AS run FROM rain)
    GROUP BY station_id, year, wet, run
),
rainy AS (
    SELECT station_id, year, max(v) AS max_1day_rain, coalesce(sum(v) FILTER (wet), 0.0) AS wet_day_rain FROM rain GROUP BY ALL
),
longest AS (
    SELECT station_id, year, coalesce(max(days) FILTER (NOT wet), 0) AS dry, coalesce(max(days) FILTER (wet), 0) AS wet FROM runs GROUP BY ALL
),
most AS (SELECT station_id, year, max(total) AS max_5day_rain FROM five GROUP BY ALL),
heat AS (
    SELECT station_id, year, max(v) FILTER (element = 'TMAX') AS max_tmax, min(v) FILTER (element = 'TMIN') AS min_tmin
    FROM readings GROUP BY ALL
)
SELECT station_id, year, max_tmax, min_tmin, max_1day_rain, max_5day_rain, wet_day_rain,
       CAST(dry AS INTEGER) AS longest_dry_spell, CAST(wet AS INTEGER) AS longest_wet_spell
FROM heat LEFT JOIN rainy USING (station_id, year) LEFT JOIN longest USING (station_id, year) LEFT JOIN most USING (station_id, year)
