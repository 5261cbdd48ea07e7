-- Next week's hourly pickups per known zone: the mean of the same hour of the week over
-- the last four complete weeks; the last pickup's week counts if its last hour is reached.
WITH last AS (
    SELECT CAST(max(pickup_datetime) AS DATE) AS last_day,
           CAST(max(pickup_datetime) + INTERVAL 1 HOUR AS DATE) AS reached FROM fact_trips
),
lm AS (
    SELECT last_day - CAST(isodow(last_day) - 1 AS INTEGER) AS last_monday,
           reached - CAST(isodow(reached) - 1 AS INTEGER) AS history_end FROM last
),
recent AS (
    SELECT pickup_locationid AS locationid,
           CAST((isodow(pickup_datetime) - 1) * 24 + hour(pickup_datetime) AS INTEGER) AS how,
           count(*) AS n
    FROM fact_trips, lm
    WHERE CAST(pickup_datetime AS DATE) >= history_end - 28 AND CAST(pickup_datetime AS DATE) < history_end
    GROUP BY 1, 2
),
grid AS (
    SELECT locationid, zone, CAST(h AS INTEGER) AS how
    FROM dim_zones, range(0, 168) AS t(h)
    WHERE borough != 'Unknown'
)
SELECT g.locationid, g.zone,
       CAST(lm.last_monday + 7 AS TIMESTAMP) + g.how * INTERVAL 1 HOUR AS forecast_hour,
       coalesce(r.n, 0) / 4.0 AS expected_pickups
FROM grid g CROSS JOIN lm LEFT JOIN recent r ON r.locationid = g.locationid AND r.how = g.how
