-- Trips per pickup id, service, ISO weekday (Monday 1) and hour of the pickup.
SELECT pickup_locationid, service_type, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM fact_trips GROUP BY 1, 2, 3, 4
