-- top_elements_per_country: DuckDB check over the raw tables.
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
act AS (
    SELECT substr(station_id, 1, 2) AS country_code, count(*) AS n
    FROM clean WHERE station_id IS NOT NULL GROUP BY 1
), top AS (
    SELECT country_code, CAST(row_number() OVER (ORDER BY n DESC, country_code ASC) AS INTEGER) AS country_rank
    FROM act QUALIFY country_rank <= 5
), per AS (
    SELECT substr(station_id, 1, 2) AS country_code, element, count(*) AS observation_count
    FROM clean WHERE station_id IS NOT NULL GROUP BY 1, 2
)
SELECT p.country_code, t.country_rank, p.element,
       CAST(row_number() OVER (PARTITION BY p.country_code ORDER BY p.observation_count DESC, p.element ASC) AS INTEGER) AS element_rank,
       p.observation_count
FROM per p JOIN top t USING (country_code)
QUALIFY element_rank <= 5
ORDER BY t.country_rank, element_rank
