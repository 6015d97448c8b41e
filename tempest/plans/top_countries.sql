-- top_countries: DuckDB check over the raw tables.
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
a AS (
    SELECT substr(station_id, 1, 2) AS country_code, count(*) AS observation_count,
           count(DISTINCT station_id) AS station_count
    FROM clean GROUP BY 1
)
SELECT a.country_code, COALESCE(n.name, a.country_code) AS country_name, a.observation_count, a.station_count
FROM a LEFT JOIN country_names n ON n.code = a.country_code
ORDER BY a.observation_count DESC, a.country_code ASC NULLS LAST LIMIT 15
