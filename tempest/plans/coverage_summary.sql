-- coverage_summary: DuckDB check over the raw tables.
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
SELECT avg(coverage_pct) AS avg_coverage, min(coverage_pct) AS min_coverage, max(coverage_pct) AS max_coverage
FROM (SELECT station_id, 100.0 * count(DISTINCT date) / (max(date) - min(date) + 1) AS coverage_pct
      FROM clean WHERE station_id IS NOT NULL GROUP BY station_id)
