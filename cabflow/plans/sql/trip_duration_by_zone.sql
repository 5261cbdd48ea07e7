-- Valid trip durations (0 to 86,400 seconds) per pickup zone name, month and service.
WITH d AS (
    SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
           epoch(dropoff_datetime) - epoch(pickup_datetime) AS secs
    FROM fact_trips
)
SELECT revenue_zone, revenue_month, service_type,
       count(*) FILTER (WHERE secs BETWEEN 0 AND 86400) AS trips,
       count(*) FILTER (WHERE secs IS NULL OR NOT (secs BETWEEN 0 AND 86400)) AS excluded,
       avg(secs) FILTER (WHERE secs BETWEEN 0 AND 86400) / 60.0 AS avg_minutes,
       max(secs) FILTER (WHERE secs BETWEEN 0 AND 86400) / 60.0 AS max_minutes
FROM d GROUP BY 1, 2, 3
