-- box_observations: DuckDB check over the raw tables.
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
)
SELECT station_id, date, element, value, mflag, qflag, sflag, obs_time, year, month, value_converted, quality_passed
FROM clean c
WHERE c.station_id IN (SELECT station_id FROM stations
                       WHERE latitude BETWEEN -35 AND 37 AND longitude BETWEEN -18 AND 52)
