-- monthly_volume_stats: DuckDB check over the raw tables.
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
v AS (
    SELECT make_date(year, month, 1) AS month_start, count(*) AS observation_count
    FROM clean WHERE date IS NOT NULL GROUP BY year, month
)
SELECT count(*) AS month_count, avg(observation_count) AS mean_count,
       CAST(quantile_cont(observation_count, 0.5) AS DOUBLE) AS median_count,
       arg_min(month_start, (-observation_count, month_start)) AS peak_month_start,
       max(observation_count) AS peak_count
FROM v
