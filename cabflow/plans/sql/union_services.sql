-- Staged green and yellow trips, tagged with their service.
SELECT *, 'Green' AS service_type FROM stg_green_tripdata
UNION ALL
SELECT *, 'Yellow' AS service_type FROM stg_yellow_tripdata
