-- class_distribution: DuckDB check over the raw tables.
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
windowed AS (
    SELECT station_id, date, latitude, longitude, tmax, tmin, prcp,
           avg(tmax) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS tmax_rolling_7d_mean,
           max(tmax) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS tmax_rolling_7d_max,
           avg(tmin) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS tmin_rolling_7d_mean,
           min(tmin) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS tmin_rolling_7d_min,
           sum(prcp) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prcp_rolling_7d_sum,
           avg(prcp) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prcp_rolling_7d_mean,
           avg(tmax) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS tmax_rolling_14d_mean,
           max(tmax) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS tmax_rolling_14d_max,
           avg(tmin) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS tmin_rolling_14d_mean,
           min(tmin) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS tmin_rolling_14d_min,
           sum(prcp) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS prcp_rolling_14d_sum,
           avg(prcp) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS prcp_rolling_14d_mean,
           avg(tmax) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS tmax_rolling_30d_mean,
           max(tmax) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS tmax_rolling_30d_max,
           avg(tmin) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS tmin_rolling_30d_mean,
           min(tmin) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS tmin_rolling_30d_min,
           sum(prcp) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS prcp_rolling_30d_sum,
           avg(prcp) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS prcp_rolling_30d_mean,
           lag(tmax, 1) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date) AS tmax_lag_1d,
           lag(prcp, 1) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date) AS prcp_lag_1d,
           lag(tmax, 3) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date) AS tmax_lag_3d,
           lag(prcp, 3) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date) AS prcp_lag_3d,
           lag(tmax, 7) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date) AS tmax_lag_7d,
           lag(prcp, 7) OVER (PARTITION BY station_id, latitude, longitude ORDER BY date) AS prcp_lag_7d
    FROM days
    WHERE latitude BETWEEN -35 AND 37 AND longitude BETWEEN -18 AND 52
),
features AS (
    SELECT *, tmax - tmax_rolling_30d_mean AS tmax_anomaly, tmin - tmin_rolling_30d_mean AS tmin_anomaly,
           CAST(month(date) AS INTEGER) AS month, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
           CASE WHEN month(date) IN (12, 1, 2) THEN 1 WHEN month(date) IN (3, 4, 5) THEN 2
                WHEN month(date) IN (6, 7, 8) THEN 3 ELSE 4 END AS season
    FROM windowed
),
thresholds AS (
    SELECT quantile_cont(prcp_rolling_30d_sum, 0.10) AS drought_threshold,
           quantile_cont(prcp, 0.95) AS flood_threshold,
           quantile_cont(tmax, 0.95) AS heatwave_threshold,
           quantile_cont(tmin, 0.05) AS cold_threshold
    FROM features
),
flags AS (
    SELECT f.station_id, f.date, f.latitude, f.longitude, f.tmax, f.tmin, f.prcp,
           CAST(f.prcp_rolling_30d_sum < t.drought_threshold AS INTEGER) AS is_drought,
           CAST(f.prcp > t.flood_threshold AS INTEGER) AS is_flood,
           CAST(f.tmax > t.heatwave_threshold AS INTEGER) AS is_heatwave,
           CAST(f.tmin < t.cold_threshold AS INTEGER) AS is_cold_spell
    FROM features f, thresholds t
),
labels AS (
    SELECT *, CASE WHEN is_drought = 1 THEN 1 WHEN is_flood = 1 THEN 2 WHEN is_heatwave = 1 THEN 3
                   WHEN is_cold_spell = 1 THEN 4 ELSE 0 END AS extreme_event
    FROM flags
)
SELECT extreme_event,
       CASE extreme_event WHEN 0 THEN 'Normal' WHEN 1 THEN 'Drought' WHEN 2 THEN 'Flood'
            WHEN 3 THEN 'Heatwave' WHEN 4 THEN 'Cold' END AS event_name,
       count(*) AS day_count
FROM labels GROUP BY extreme_event ORDER BY extreme_event
