-- High-volume trip fact over stg_fhvhv_tripdata and dim_zones.
WITH zones AS (
    SELECT * FROM dim_zones WHERE borough != 'Unknown'
)
SELECT
    t.*,
    pz.borough AS pickup_borough, pz.zone AS pickup_zone,
    dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM stg_fhvhv_tripdata t
JOIN zones pz ON t.pickup_locationid = pz.locationid
JOIN zones dz ON t.dropoff_locationid = dz.locationid
