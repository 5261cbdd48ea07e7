-- Per pickup zone name and service: trips, and the fares at ranks ceil(0.5 n) and
-- ceil(0.9 n) in ascending order (the sketch is exact at this group size).
WITH g AS (
    SELECT pickup_zone AS revenue_zone, service_type, count(*) AS trips,
           list_sort(list(CAST(fare_amount AS DOUBLE))) AS fares
    FROM fact_trips GROUP BY 1, 2
)
SELECT revenue_zone, service_type, trips,
       fares[greatest(1, CAST(ceil(CAST(0.5 AS DOUBLE) * trips) AS BIGINT))] AS median_fare,
       fares[greatest(1, CAST(ceil(CAST(0.9 AS DOUBLE) * trips) AS BIGINT))] AS p90_fare
FROM g
