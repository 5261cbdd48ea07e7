-- Node statuses of the ordered warehouse build: models built unless they read a skipped
-- model or one with a failed error-severity check; checks graded, or skipped with their model.
WITH q AS (
    SELECT * FROM quality_report
    WHERE model IN ('stg_green_tripdata', 'stg_yellow_tripdata', 'dm_monthly_zone_revenue')
),
flags AS (
    SELECT coalesce(bool_or(status = 'error') FILTER (WHERE model IN ('stg_green_tripdata', 'stg_yellow_tripdata')), false) AS staging_error
    FROM q
),
models AS (
    SELECT 1 AS ord, 'taxi_zone_lookup' AS node, 'built' AS status
    UNION ALL SELECT 2, 'dim_zones', 'built'
    UNION ALL SELECT 3, 'stg_green_tripdata', 'built'
    UNION ALL SELECT 9, 'stg_yellow_tripdata', 'built'
    UNION ALL SELECT 15, 'fact_trips', CASE WHEN staging_error THEN 'skipped' ELSE 'built' END FROM flags
    UNION ALL SELECT 16, 'dm_monthly_zone_revenue', CASE WHEN staging_error THEN 'skipped' ELSE 'built' END FROM flags
)
SELECT node, 'model' AS kind, status FROM models
UNION ALL
SELECT q.model || '.' || q.column_name || '.' || q.check_name AS node, 'check' AS kind,
       CASE WHEN q.model = 'dm_monthly_zone_revenue' AND flags.staging_error THEN 'skipped' ELSE q.status END AS status
FROM q, flags
