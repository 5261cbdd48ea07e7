-- Trips, fares, totals and mean distance per service, month and rate code.
SELECT service_type, date_trunc('month', pickup_datetime) AS revenue_month, ratecodeid,
       any_value(rate_description) AS rate_description, count(*) AS trips, sum(fare_amount) AS fare,
       sum(total_amount) AS total, avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM fact_trips GROUP BY 1, 2, 3
