-- The constant trip type and e-hail fee of staged yellow trips.
SELECT tripid, trip_type, ehail_fee FROM stg_yellow_tripdata
