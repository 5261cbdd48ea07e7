-- Trips, totals and trip share per service, pickup month and payment description.
WITH g AS (
    SELECT service_type, date_trunc('month', pickup_datetime) AS revenue_month, payment_type_description,
           count(*) AS trips, sum(total_amount) AS total
    FROM fact_trips GROUP BY 1, 2, 3
)
SELECT *, CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY service_type, revenue_month) AS trip_share
FROM g
