-- Trip fact over stg_green_tripdata, stg_yellow_tripdata and dim_zones.
WITH trips AS (
    SELECT *, 'Green' AS service_type FROM stg_green_tripdata
    UNION ALL
    SELECT *, 'Yellow' AS service_type FROM stg_yellow_tripdata
),
zones AS (
    SELECT * FROM dim_zones WHERE borough != 'Unknown'
)
SELECT
    t.tripid, t.vendorid, t.service_type, t.ratecodeid,
    CASE t.ratecodeid WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
        WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' END AS rate_description,
    t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
    t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
    t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
    t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
    t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount, t.payment_type,
    t.payment_type_description, t.congestion_surcharge
FROM trips t
JOIN zones pz ON t.pickup_locationid = pz.locationid
JOIN zones dz ON t.dropoff_locationid = dz.locationid
