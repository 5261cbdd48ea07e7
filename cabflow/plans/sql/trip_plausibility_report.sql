-- Impossible durations, distances and speeds per service and month; first reason only.
WITH d AS (
    SELECT service_type, date_trunc('month', pickup_datetime) AS revenue_month, trip_distance,
           epoch(dropoff_datetime) - epoch(pickup_datetime) AS secs
    FROM fact_trips
),
c AS (
    SELECT *, coalesce(secs <= 0 OR secs > 86400, false) AS bad_dur,
           coalesce(trip_distance <= 0 OR trip_distance > 500, false) AS bad_dist,
           coalesce(CAST(trip_distance AS DOUBLE) / (secs / 3600.0) > 100, false) AS fast
    FROM d
)
SELECT service_type, revenue_month, count(*) AS trips,
       count(*) FILTER (WHERE bad_dur) AS bad_duration,
       count(*) FILTER (WHERE NOT bad_dur AND bad_dist) AS bad_distance,
       count(*) FILTER (WHERE NOT bad_dur AND NOT bad_dist AND fast) AS too_fast
FROM c GROUP BY 1, 2
