-- The sixteen declared checks over uncapped staging and both marts, graded by severity.
WITH counts AS (
    SELECT 'stg_green_tripdata' AS model, 'tripid' AS column_name, 'unique' AS check_name, 'warn' AS severity,
           (SELECT count(*) FROM (SELECT tripid FROM stg_green_tripdata WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'stg_green_tripdata', 'tripid', 'not_null', 'warn',
           (SELECT count(*) FROM stg_green_tripdata WHERE tripid IS NULL)
    UNION ALL SELECT 'stg_green_tripdata', 'pickup_locationid', 'relationships', 'warn',
           (SELECT count(*) FROM stg_green_tripdata WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones))
    UNION ALL SELECT 'stg_green_tripdata', 'dropoff_locationid', 'relationships', 'error',
           (SELECT count(*) FROM stg_green_tripdata WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones))
    UNION ALL SELECT 'stg_green_tripdata', 'payment_type', 'accepted_values', 'warn',
           (SELECT count(DISTINCT payment_type) FROM stg_green_tripdata WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))
    UNION ALL SELECT 'stg_yellow_tripdata', 'tripid', 'unique', 'warn',
           (SELECT count(*) FROM (SELECT tripid FROM stg_yellow_tripdata WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_yellow_tripdata', 'tripid', 'not_null', 'warn',
           (SELECT count(*) FROM stg_yellow_tripdata WHERE tripid IS NULL)
    UNION ALL SELECT 'stg_yellow_tripdata', 'pickup_locationid', 'relationships', 'warn',
           (SELECT count(*) FROM stg_yellow_tripdata WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones))
    UNION ALL SELECT 'stg_yellow_tripdata', 'dropoff_locationid', 'relationships', 'warn',
           (SELECT count(*) FROM stg_yellow_tripdata WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones))
    UNION ALL SELECT 'stg_yellow_tripdata', 'payment_type', 'accepted_values', 'warn',
           (SELECT count(DISTINCT payment_type) FROM stg_yellow_tripdata WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))
    UNION ALL SELECT 'stg_fhvhv_tripdata', 'tripid', 'unique', 'warn',
           (SELECT count(*) FROM (SELECT tripid FROM stg_fhvhv_tripdata WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_fhvhv_tripdata', 'tripid', 'not_null', 'warn',
           (SELECT count(*) FROM stg_fhvhv_tripdata WHERE tripid IS NULL)
    UNION ALL SELECT 'stg_fhvhv_tripdata', 'pickup_locationid', 'relationships', 'warn',
           (SELECT count(*) FROM stg_fhvhv_tripdata WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones))
    UNION ALL SELECT 'stg_fhvhv_tripdata', 'dropoff_locationid', 'relationships', 'warn',
           (SELECT count(*) FROM stg_fhvhv_tripdata WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones))
    UNION ALL SELECT 'dm_monthly_zone_revenue', 'revenue_monthly_total_amount', 'not_null', 'error',
           (SELECT count(*) FROM dm_monthly_zone_revenue WHERE revenue_monthly_total_amount IS NULL)
    UNION ALL SELECT 'dm_monthly_zone_revenue_fhvhv', 'revenue_monthly_fhvhv_total_amount', 'not_null', 'error',
           (SELECT count(*) FROM dm_monthly_zone_revenue_fhvhv WHERE revenue_monthly_fhvhv_total_amount IS NULL)
)
SELECT model, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM counts
