-- station_warming_trends: DuckDB check over the raw tables.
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
    SELECT station_id, element, date, min(value_converted) AS value
    FROM clean
    WHERE quality_passed AND station_id IS NOT NULL AND date IS NOT NULL AND element IN ('TMAX', 'TMIN') AND value_converted BETWEEN -90 AND 60
    GROUP BY ALL
),
means AS (
    SELECT station_id, element, year(date) AS year, month(date) AS month, CAST(round(avg(value) * 1e6) AS BIGINT) AS millionths
    FROM readings GROUP BY ALL HAVING count(*) >= 20
),
slopes AS (
    SELECT station_id, element, round(median(10.0 * (b.millionths - a.millionths) / (b.year - a.year))) / 1e6 AS trend_per_decade,
           sum(sign(b.millionths - a.millionths)) AS s
    FROM means a JOIN means b USING (station_id, element, month) WHERE b.year > a.year GROUP BY ALL
),
counts AS (
    SELECT station_id, element, CAST(sum(n) AS BIGINT) AS months, sum(n * (n - 1) * (2 * n + 5) / 18.0) AS v
    FROM (SELECT station_id, element, month, count(*) AS n FROM means GROUP BY ALL) GROUP BY ALL
)
SELECT station_id, element, months, trend_per_decade, (s - sign(s)) / sqrt(v) AS z_score
FROM slopes JOIN counts USING (station_id, element)
