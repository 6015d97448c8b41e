-- validate_requests: DuckDB check over the raw tables.
WITH parsed AS (
    SELECT request_id, received_at,
           CASE WHEN body <> '' AND json_valid(body) THEN json_extract(body, '$.features') END AS feats,
           CASE WHEN body <> '' AND json_valid(body) THEN json_extract_string(body, '$.station_id') END AS station_id
    FROM api_requests
),
checked AS (
    SELECT *,
    CASE WHEN feats IS NULL OR json_type(feats) <> 'OBJECT' THEN 'Invalid JSON'
         WHEN station_id IS NULL THEN 'Missing station_id'
         WHEN NOT list_contains(json_keys(feats), 'tmax') THEN 'Missing required feature: tmax'
         WHEN NOT list_contains(json_keys(feats), 'tmin') THEN 'Missing required feature: tmin'
         WHEN NOT list_contains(json_keys(feats), 'prcp') THEN 'Missing required feature: prcp'
         WHEN NOT list_contains(json_keys(feats), 'latitude') THEN 'Missing required feature: latitude'
         WHEN NOT list_contains(json_keys(feats), 'longitude') THEN 'Missing required feature: longitude'
         WHEN (CASE WHEN json_type(feats, '$."tmax"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmax"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmax"') AS DOUBLE) END) IS NULL THEN 'Invalid value for feature: tmax'
         WHEN (CASE WHEN json_type(feats, '$."tmin"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmin"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmin"') AS DOUBLE) END) IS NULL THEN 'Invalid value for feature: tmin'
         WHEN (CASE WHEN json_type(feats, '$."prcp"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."prcp"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."prcp"') AS DOUBLE) END) IS NULL THEN 'Invalid value for feature: prcp'
         WHEN (CASE WHEN json_type(feats, '$."latitude"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."latitude"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."latitude"') AS DOUBLE) END) IS NULL THEN 'Invalid value for feature: latitude'
         WHEN (CASE WHEN json_type(feats, '$."longitude"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."longitude"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."longitude"') AS DOUBLE) END) IS NULL THEN 'Invalid value for feature: longitude'
    END AS error
    FROM parsed
)
SELECT request_id, received_at, station_id, error IS NULL AS is_valid, error FROM checked
