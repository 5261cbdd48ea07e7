-- Trips, totals and street hails per service, pickup service zone and month.
SELECT f.service_type, z.service_zone AS pickup_service_zone, date_trunc('month', f.pickup_datetime) AS revenue_month,
       count(*) AS trips, sum(f.total_amount) AS total, count(*) FILTER (WHERE f.trip_type = 1) AS street_hails
FROM fact_trips f LEFT JOIN dim_zones z ON f.pickup_locationid = z.locationid
GROUP BY 1, 2, 3
