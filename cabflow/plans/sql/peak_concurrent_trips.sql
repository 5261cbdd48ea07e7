-- The most taxi trips under way at once per service and day, by a running total over all changes.
WITH trips AS (
    SELECT 'Yellow' AS service_type, tpep_pickup_datetime AS started, tpep_dropoff_datetime AS ended
    FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM yellow_trips)
    WHERE VendorID IS NOT NULL AND fare_amount > 0 AND CAST(fare_amount AS VARCHAR) NOT ILIKE '%nan'
    UNION ALL
    SELECT 'Green', lpep_pickup_datetime, lpep_dropoff_datetime
    FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM green_trips)
    WHERE VendorID IS NOT NULL AND fare_amount > 0 AND CAST(fare_amount AS VARCHAR) NOT ILIKE '%nan'
),
kept AS (
    SELECT * FROM trips
    WHERE started BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
      AND ended > started AND ended <= started + INTERVAL 24 HOUR
),
instants AS (
    SELECT service_type, started AS moment FROM kept
    UNION SELECT service_type, ended FROM kept
    UNION SELECT service_type, date_trunc('day', started) FROM kept
    UNION SELECT service_type, date_trunc('day', ended) FROM kept
),
changes AS (
    SELECT service_type, started AS moment, 1 AS change FROM kept
    UNION ALL SELECT service_type, ended, -1 FROM kept
    UNION ALL SELECT service_type, moment, 0 FROM instants
),
levels AS (
    SELECT service_type, moment, sum(sum(change)) OVER (PARTITION BY service_type ORDER BY moment) AS level
    FROM changes GROUP BY service_type, moment
)
SELECT service_type, CAST(moment AS DATE) AS day, CAST(level AS BIGINT) AS peak_trips, moment AS peak_at
FROM levels
WHERE level > 0
QUALIFY row_number() OVER (PARTITION BY service_type, CAST(moment AS DATE) ORDER BY level DESC, moment) = 1
