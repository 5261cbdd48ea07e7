-- Pickup-dropoff id pairs carrying at least 0.5% of all taxi fact trips, with exact counts.
WITH pairs AS (
    SELECT pickup_locationid, dropoff_locationid, count(*) AS n FROM fact_trips GROUP BY 1, 2
)
SELECT pickup_locationid, dropoff_locationid, CAST(n AS DOUBLE) AS approx_trips
FROM pairs WHERE n >= 0.005 * (SELECT sum(n) FROM pairs)
