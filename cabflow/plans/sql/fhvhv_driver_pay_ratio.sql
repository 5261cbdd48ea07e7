-- Fares, driver pay, company pay and driver share per company and month.
WITH g AS (
    SELECT company_name, date_trunc('month', pickup_datetime) AS revenue_month,
           sum(base_passenger_fare) AS fares, sum(driver_pay) AS driver_pay, sum(company_pay) AS company_pay
    FROM fact_trips_fhvhv GROUP BY 1, 2
)
SELECT *, CASE WHEN fares != 0 THEN CAST(driver_pay AS DOUBLE) / CAST(fares AS DOUBLE) END AS pay_ratio FROM g
