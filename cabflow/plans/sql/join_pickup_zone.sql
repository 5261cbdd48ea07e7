-- Staged trips of both services with their known pickup zone.
SELECT u.pickup_locationid, u.* EXCLUDE (pickup_locationid), z.borough AS pickup_borough, z.zone AS pickup_zone
FROM union_services u JOIN dim_zones z ON u.pickup_locationid = z.locationid AND z.borough != 'Unknown'
