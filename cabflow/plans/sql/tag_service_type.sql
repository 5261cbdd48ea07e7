-- Staged yellow trips tagged with their service.
SELECT *, 'Yellow' AS service_type FROM stg_yellow_tripdata
