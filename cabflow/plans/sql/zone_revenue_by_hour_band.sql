-- Trips and totals per pickup zone name, month, service and time-of-day band.
SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       CASE WHEN hour(pickup_datetime) BETWEEN 0 AND 5 THEN 'night'
            WHEN hour(pickup_datetime) BETWEEN 6 AND 9 THEN 'morning_peak'
            WHEN hour(pickup_datetime) BETWEEN 10 AND 15 THEN 'midday'
            WHEN hour(pickup_datetime) BETWEEN 16 AND 19 THEN 'evening_peak'
            ELSE 'evening' END AS hour_band,
       count(*) AS trips, sum(total_amount) AS total
FROM fact_trips GROUP BY 1, 2, 3, 4
