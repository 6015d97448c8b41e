-- element_distribution: DuckDB check over the raw tables.
SELECT element, count(*) AS observation_count FROM observations
GROUP BY element ORDER BY observation_count DESC, element ASC
