-- Trips, fares and totals per pickup borough, pickup month and service.
SELECT pickup_borough, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       count(*) AS trips, sum(fare_amount) AS fare, sum(total_amount) AS total
FROM fact_trips GROUP BY 1, 2, 3
