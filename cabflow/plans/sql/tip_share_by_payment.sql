-- Tips over fares per service and payment type.
WITH g AS (
    SELECT service_type, payment_type, count(*) AS trips, sum(tip_amount) AS tips, sum(fare_amount) AS fares
    FROM fact_trips GROUP BY 1, 2
)
SELECT *, CASE WHEN fares != 0 THEN CAST(tips AS DOUBLE) / CAST(fares AS DOUBLE) END AS tip_share FROM g
