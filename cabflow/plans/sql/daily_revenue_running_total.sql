-- Daily trips and totals per service with a month-to-date running total.
WITH d AS (
    SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, sum(total_amount) AS total
    FROM fact_trips GROUP BY 1, 2
)
SELECT *, sum(total) OVER (PARTITION BY service_type, date_trunc('month', pickup_date) ORDER BY pickup_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date
FROM d
