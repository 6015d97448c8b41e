-- read_stations: DuckDB check over the raw tables.
WITH stations AS (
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
SELECT * FROM stations
