-- Trips of all four services between known zones.
SELECT tripid, service_type, pickup_datetime, dropoff_datetime, pickup_locationid, pickup_borough, pickup_zone,
       dropoff_locationid, dropoff_borough, dropoff_zone, trip_distance, total_amount
FROM fact_trips
UNION ALL
SELECT tripid, 'FHVHV', pickup_datetime, dropoff_datetime, pickup_locationid, pickup_borough, pickup_zone,
       dropoff_locationid, dropoff_borough, dropoff_zone, CAST(trip_miles AS DECIMAL(38, 9)), total_amount
FROM fact_trips_fhvhv
UNION ALL
SELECT f.tripid, 'FHV', f.pickup_datetime, f.dropoff_datetime, f.pickup_locationid, p.borough, p.zone,
       f.dropoff_locationid, d.borough, d.zone, NULL, NULL
FROM fhv_staging f
JOIN dim_zones p ON f.pickup_locationid = p.locationid AND p.borough <> 'Unknown'
JOIN dim_zones d ON f.dropoff_locationid = d.locationid AND d.borough <> 'Unknown'
