-- Trips, totals and tolls from and to each airport zone per month and service.
WITH airports AS (
    SELECT locationid FROM dim_zones WHERE service_zone IN ('Airports', 'EWR')
),
legs AS (
    SELECT a.locationid AS airport_locationid, 'from' AS direction, f.* FROM fact_trips f JOIN airports a ON f.pickup_locationid = a.locationid
    UNION ALL
    SELECT a.locationid AS airport_locationid, 'to' AS direction, f.* FROM fact_trips f JOIN airports a ON f.dropoff_locationid = a.locationid
)
SELECT airport_locationid, direction, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       count(*) AS trips, sum(total_amount) AS total, sum(tolls_amount) AS tolls
FROM legs GROUP BY 1, 2, 3, 4
