-- neighbour_temperature_check: DuckDB check over the raw tables, comparing every two series.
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
readings AS (
    SELECT station_id, latitude, longitude, date, 'TMAX' AS element, tmax AS value FROM days WHERE tmax IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    UNION ALL
    SELECT station_id, latitude, longitude, date, 'TMIN', tmin FROM days WHERE tmin IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
usual AS (
    SELECT station_id, latitude, longitude, element, month(date) AS month, median(value) AS usual FROM readings GROUP BY ALL
),
anomalies AS (
    SELECT r.*, value - usual AS anomaly
    FROM readings r JOIN usual u ON r.station_id = u.station_id AND r.latitude = u.latitude AND r.longitude = u.longitude
        AND r.element = u.element AND month(r.date) = u.month
),
places AS (SELECT DISTINCT station_id, latitude, longitude FROM readings),
pairs AS (
    SELECT a.station_id, a.latitude, a.longitude, b.station_id AS other_id, b.latitude AS other_latitude, b.longitude AS other_longitude,
           round(1000 * 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS metres
    FROM places a JOIN places b ON a.station_id <> b.station_id
),
near AS (
    SELECT a.station_id, a.latitude, a.longitude, a.date, a.element, a.value, a.anomaly, b.anomaly AS other_anomaly
    FROM anomalies a
    JOIN pairs p ON p.station_id = a.station_id AND p.latitude = a.latitude AND p.longitude = a.longitude AND metres <= 300000
    JOIN anomalies b ON b.station_id = other_id AND b.latitude = other_latitude AND b.longitude = other_longitude
        AND b.date = a.date AND b.element = a.element
    QUALIFY row_number() OVER (PARTITION BY a.station_id, a.latitude, a.longitude, a.date, a.element
                               ORDER BY metres, other_id, other_latitude, other_longitude) <= 7
),
compared AS (
    SELECT station_id, latitude, longitude, date, element, value, CAST(count(*) AS INTEGER) AS neighbour_count,
           round(anomaly - median(other_anomaly), 6) AS difference
    FROM near GROUP BY station_id, latitude, longitude, date, element, value, anomaly
)
SELECT * FROM compared WHERE neighbour_count >= 3 AND abs(difference) > 10
