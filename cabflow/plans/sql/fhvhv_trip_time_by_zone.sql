-- High-volume trip time, speed and long trips per pickup id and month.
SELECT pickup_locationid, date_trunc('month', pickup_datetime) AS revenue_month, count(*) AS trips,
       avg(trip_time) / 60.0 AS avg_trip_minutes,
       avg(CASE WHEN trip_time > 0 AND trip_miles > 0 THEN CAST(trip_miles AS DOUBLE) / (trip_time / 3600.0) END) AS avg_mph,
       count(*) FILTER (WHERE trip_time > 3600) AS long_trips
FROM fact_trips_fhvhv GROUP BY 1, 2
