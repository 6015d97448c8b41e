-- null_profile: DuckDB check over the raw tables.
WITH counts AS (
    SELECT 'station_id' AS column_name, count(*) FILTER (WHERE station_id IS NULL) AS null_count FROM observations
    UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM observations
    UNION ALL SELECT 'element', count(*) FILTER (WHERE element IS NULL) FROM observations
    UNION ALL SELECT 'value', count(*) FILTER (WHERE value IS NULL) FROM observations
    UNION ALL SELECT 'mflag', count(*) FILTER (WHERE mflag IS NULL) FROM observations
    UNION ALL SELECT 'qflag', count(*) FILTER (WHERE qflag IS NULL) FROM observations
    UNION ALL SELECT 'sflag', count(*) FILTER (WHERE sflag IS NULL) FROM observations
    UNION ALL SELECT 'obs_time', count(*) FILTER (WHERE obs_time IS NULL) FROM observations
)
SELECT column_name, null_count, 100.0 * null_count / (SELECT count(*) FROM observations) AS null_percentage
FROM counts WHERE null_count > 0
ORDER BY null_count DESC, column_name ASC
