-- value_histogram: DuckDB check over the raw tables.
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
    SELECT element, value_converted AS x,
           min(value_converted) OVER (PARTITION BY element) AS lo,
           max(value_converted) OVER (PARTITION BY element) AS hi,
           avg(value_converted) OVER (PARTITION BY element) AS element_mean,
           min(value) OVER (PARTITION BY element) AS ilo,
           max(value) OVER (PARTITION BY element) AS ihi,
           value
    FROM clean WHERE element IN ('TMAX', 'TMIN') AND value_converted IS NOT NULL
), b AS (
    SELECT *, CASE WHEN ihi = ilo THEN 1
                   ELSE least(50, 1 + CAST(floor(50 * (value - ilo) / (ihi - ilo)) AS INTEGER)) END AS bin
    FROM v
)
SELECT element, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_low, lo + bin * (hi - lo) / 50 AS bin_high,
       count(*) AS row_count, any_value(element_mean) AS element_mean
FROM b GROUP BY element, bin, lo, hi ORDER BY element, bin
