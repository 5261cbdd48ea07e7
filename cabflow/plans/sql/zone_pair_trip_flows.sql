-- Trips, totals and mean distance per pickup id, dropoff id and pickup month.
SELECT pickup_locationid, dropoff_locationid, date_trunc('month', pickup_datetime) AS revenue_month,
       count(*) AS trips, sum(total_amount) AS total, avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM fact_trips GROUP BY 1, 2, 3
