-- align_features: DuckDB check over the raw tables.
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
SELECT request_id, received_at, station_id,
       [coalesce(CASE WHEN json_type(feats, '$."latitude"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."latitude"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."latitude"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."longitude"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."longitude"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."longitude"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmax"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmax"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmax"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmin"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmin"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmin"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."prcp"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."prcp"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."prcp"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmax_rolling_7d_mean"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmax_rolling_7d_mean"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmax_rolling_7d_mean"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmax_rolling_7d_max"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmax_rolling_7d_max"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmax_rolling_7d_max"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmin_rolling_7d_mean"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmin_rolling_7d_mean"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmin_rolling_7d_mean"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmin_rolling_7d_min"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmin_rolling_7d_min"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmin_rolling_7d_min"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."prcp_rolling_7d_sum"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."prcp_rolling_7d_sum"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."prcp_rolling_7d_sum"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."prcp_rolling_7d_mean"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."prcp_rolling_7d_mean"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."prcp_rolling_7d_mean"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmax_rolling_14d_mean"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmax_rolling_14d_mean"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmax_rolling_14d_mean"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmax_rolling_14d_max"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmax_rolling_14d_max"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmax_rolling_14d_max"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmin_rolling_14d_mean"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmin_rolling_14d_mean"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmin_rolling_14d_mean"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmin_rolling_14d_min"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmin_rolling_14d_min"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmin_rolling_14d_min"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."prcp_rolling_14d_sum"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."prcp_rolling_14d_sum"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."prcp_rolling_14d_sum"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."prcp_rolling_14d_mean"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."prcp_rolling_14d_mean"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."prcp_rolling_14d_mean"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmax_rolling_30d_mean"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmax_rolling_30d_mean"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmax_rolling_30d_mean"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmax_rolling_30d_max"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmax_rolling_30d_max"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmax_rolling_30d_max"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmin_rolling_30d_mean"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmin_rolling_30d_mean"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmin_rolling_30d_mean"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmin_rolling_30d_min"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmin_rolling_30d_min"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmin_rolling_30d_min"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."prcp_rolling_30d_sum"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."prcp_rolling_30d_sum"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."prcp_rolling_30d_sum"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."prcp_rolling_30d_mean"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."prcp_rolling_30d_mean"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."prcp_rolling_30d_mean"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmax_lag_1d"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmax_lag_1d"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmax_lag_1d"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."prcp_lag_1d"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."prcp_lag_1d"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."prcp_lag_1d"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmax_lag_3d"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmax_lag_3d"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmax_lag_3d"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."prcp_lag_3d"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."prcp_lag_3d"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."prcp_lag_3d"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmax_lag_7d"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmax_lag_7d"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmax_lag_7d"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."prcp_lag_7d"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."prcp_lag_7d"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."prcp_lag_7d"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmax_anomaly"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmax_anomaly"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmax_anomaly"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."tmin_anomaly"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."tmin_anomaly"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."tmin_anomaly"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."month"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."month"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."month"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."day_of_year"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."day_of_year"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."day_of_year"') AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN json_type(feats, '$."season"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(json_extract(feats, '$."season"') AS DOUBLE)) THEN CAST(json_extract(feats, '$."season"') AS DOUBLE) END, 0.0)] AS features
FROM checked WHERE error IS NULL
