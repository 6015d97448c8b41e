-- quality_metrics: DuckDB check over the raw tables.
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
)
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE station_id IS NULL) AS null_station_ids,
       count(*) FILTER (WHERE date IS NULL) AS null_dates,
       count(*) FILTER (WHERE element IN ('TMAX', 'TMIN', 'TAVG') AND (value_converted > 60 OR value_converted < -90)) AS temp_out_of_range,
       count(*) FILTER (WHERE NOT quality_passed) AS failed_quality_checks,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT station_id, date, element FROM clean)) AS duplicate_records
FROM clean
