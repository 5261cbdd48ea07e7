-- Monthly revenue mart over fact_trips; the mean distance is rounded exactly,
-- half away from zero, on integer units of 10^-9.
WITH grouped AS (
    SELECT
        pickup_zone AS revenue_zone,
        date_trunc('month', pickup_datetime) AS revenue_month,
        service_type,
        sum(fare_amount) AS revenue_monthly_fare,
        sum(extra) AS revenue_monthly_extra,
        sum(mta_tax) AS revenue_monthly_mta_tax,
        sum(tip_amount) AS revenue_monthly_tip_amount,
        sum(tolls_amount) AS revenue_monthly_tolls_amount,
        sum(ehail_fee) AS revenue_monthly_ehail_fee,
        sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
        sum(total_amount) AS revenue_monthly_total_amount,
        sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
        count(tripid) AS total_monthly_trips,
        CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) AS avg_montly_passenger_count,
        CAST(sum(trip_distance) * 1000000000 AS HUGEINT) AS s,
        count(trip_distance) AS n
    FROM fact_trips
    GROUP BY 1, 2, 3
)
SELECT
    revenue_zone, revenue_month, service_type,
    revenue_monthly_fare, revenue_monthly_extra, revenue_monthly_mta_tax,
    revenue_monthly_tip_amount, revenue_monthly_tolls_amount, revenue_monthly_ehail_fee,
    revenue_monthly_improvement_surcharge, revenue_monthly_total_amount,
    revenue_monthly_congestion_surcharge, total_monthly_trips, avg_montly_passenger_count,
    CASE WHEN n > 0 THEN
        CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.000000001 AS DECIMAL(38, 9))
    END AS avg_montly_trip_distance
FROM grouped
