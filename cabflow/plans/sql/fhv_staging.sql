-- Staged for-hire trips: one row per dispatching base and pickup time.
WITH rounded AS (
    SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime, Affiliated_base_number AS affiliated_base_number,
           CASE WHEN CAST(PUlocationID AS VARCHAR) ILIKE '%nan' THEN NULL ELSE CAST(round(PUlocationID) AS BIGINT) END AS pickup_locationid,
           CASE WHEN CAST(DOlocationID AS VARCHAR) ILIKE '%nan' THEN NULL ELSE CAST(round(DOlocationID) AS BIGINT) END AS dropoff_locationid,
           CASE WHEN CAST(SR_Flag AS VARCHAR) ILIKE '%nan' THEN NULL ELSE CAST(round(SR_Flag) AS BIGINT) END AS sr_flag
    FROM fhv_trips
)
SELECT md5(coalesce(dispatching_base_num, '') || '-' || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') || '+00') AS tripid,
       dispatching_base_num, affiliated_base_number, pickup_datetime, dropoff_datetime,
       pickup_locationid, dropoff_locationid, sr_flag
FROM rounded
QUALIFY row_number() OVER (
    PARTITION BY dispatching_base_num, pickup_datetime
    ORDER BY dropoff_datetime NULLS FIRST, pickup_locationid NULLS FIRST, dropoff_locationid NULLS FIRST, sr_flag NULLS FIRST,
             affiliated_base_number NULLS FIRST
) = 1
