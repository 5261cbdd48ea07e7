-- Valid waits (0 to 3,600 seconds) from request to pickup per pickup id and month.
WITH d AS (
    SELECT pickup_locationid, date_trunc('month', pickup_datetime) AS revenue_month, on_scene_datetime,
           epoch(pickup_datetime) - epoch(request_datetime) AS wait
    FROM fact_trips_fhvhv
)
SELECT pickup_locationid, revenue_month,
       count(*) FILTER (WHERE wait BETWEEN 0 AND 3600) AS trips,
       count(*) FILTER (WHERE wait IS NULL OR NOT (wait BETWEEN 0 AND 3600)) AS excluded,
       avg(wait) FILTER (WHERE wait BETWEEN 0 AND 3600) AS avg_wait_seconds,
       count(on_scene_datetime) AS on_scene_known
FROM d GROUP BY 1, 2
