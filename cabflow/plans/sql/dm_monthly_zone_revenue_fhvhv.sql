-- High-volume monthly mart over fact_trips_fhvhv; exact rounded mean of trip miles.
WITH grouped AS (
    SELECT
        pickup_zone AS revenue_zone,
        date_trunc('month', pickup_datetime) AS revenue_month,
        company_name,
        sum(base_passenger_fare) AS revenue_monthly_fhvhv_base_passenger_fare,
        sum(tolls) AS revenue_monthly_fhvhv_tolls,
        sum(bcf) AS revenue_monthly_fhvhv_bcf,
        sum(sales_tax) AS revenue_monthly_fhvhv_sales_tax,
        sum(congestion_surcharge) AS revenue_monthly_fhvhv_congestion_surcharge,
        sum(airport_fee) AS revenue_monthly_fhvhv_airport_fee,
        sum(tips) AS revenue_monthly_fhvhv_tips,
        sum(driver_pay) AS revenue_monthly_fhvhv_driver_pay,
        sum(company_pay) AS revenue_monthly_fhvhv_company_pay,
        sum(total_amount) AS revenue_monthly_fhvhv_total_amount,
        count(*) AS total_monthly_trips,
        CAST(sum(trip_miles) * 1000000000 AS HUGEINT) AS s,
        count(trip_miles) AS n
    FROM fact_trips_fhvhv
    GROUP BY 1, 2, 3
)
SELECT
    revenue_zone, revenue_month, company_name,
    revenue_monthly_fhvhv_base_passenger_fare, revenue_monthly_fhvhv_tolls,
    revenue_monthly_fhvhv_bcf, revenue_monthly_fhvhv_sales_tax,
    revenue_monthly_fhvhv_congestion_surcharge, revenue_monthly_fhvhv_airport_fee,
    revenue_monthly_fhvhv_tips, revenue_monthly_fhvhv_driver_pay,
    revenue_monthly_fhvhv_company_pay, revenue_monthly_fhvhv_total_amount,
    total_monthly_trips,
    CASE WHEN n > 0 THEN
        CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.000000001 AS DECIMAL(38, 9))
    END AS avg_monthly_trip_miles
FROM grouped
