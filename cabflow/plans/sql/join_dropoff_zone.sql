-- Staged trips of both services with their known dropoff zone.
SELECT u.dropoff_locationid, u.* EXCLUDE (dropoff_locationid), z.borough AS dropoff_borough, z.zone AS dropoff_zone
FROM union_services u JOIN dim_zones z ON u.dropoff_locationid = z.locationid AND z.borough != 'Unknown'
