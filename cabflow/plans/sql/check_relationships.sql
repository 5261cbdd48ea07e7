-- Staged yellow trips whose pickup id is not in the zone lookup.
SELECT * FROM stg_yellow_tripdata
WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones)
