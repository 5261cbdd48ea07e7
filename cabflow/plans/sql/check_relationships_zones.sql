-- Trip rows of every service whose pickup or dropoff id is missing from the zone lookup.
WITH ids AS (
    SELECT 'yellow' AS service, 'pickup' AS role, CAST(PULocationID AS DOUBLE) AS locationid FROM yellow_trips
    UNION ALL SELECT 'yellow', 'dropoff', CAST(DOLocationID AS DOUBLE) FROM yellow_trips
    UNION ALL SELECT 'green', 'pickup', CAST(PULocationID AS DOUBLE) FROM green_trips
    UNION ALL SELECT 'green', 'dropoff', CAST(DOLocationID AS DOUBLE) FROM green_trips
    UNION ALL SELECT 'fhv', 'pickup', PUlocationID FROM fhv_trips
    UNION ALL SELECT 'fhv', 'dropoff', DOlocationID FROM fhv_trips
    UNION ALL SELECT 'fhvhv', 'pickup', CAST(PULocationID AS DOUBLE) FROM fhvhv_trips
    UNION ALL SELECT 'fhvhv', 'dropoff', CAST(DOLocationID AS DOUBLE) FROM fhvhv_trips
)
SELECT service, role, locationid, count(*) AS rows
FROM ids
WHERE locationid IS NOT NULL AND CAST(locationid AS VARCHAR) NOT ILIKE '%nan'
  AND locationid NOT IN (SELECT CAST(LocationID AS DOUBLE) FROM taxi_zones)
GROUP BY 1, 2, 3
