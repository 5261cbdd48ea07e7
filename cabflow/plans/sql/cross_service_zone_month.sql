-- Trips per pickup zone name and month for yellow, green and high-volume services.
WITH t AS (
    SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type FROM fact_trips
    UNION ALL
    SELECT pickup_zone, date_trunc('month', pickup_datetime), 'FHVHV' FROM fact_trips_fhvhv
),
g AS (
    SELECT revenue_zone, revenue_month,
           count(*) FILTER (WHERE service_type = 'Yellow') AS yellow_trips,
           count(*) FILTER (WHERE service_type = 'Green') AS green_trips,
           count(*) FILTER (WHERE service_type = 'FHVHV') AS fhvhv_trips
    FROM t GROUP BY 1, 2
)
SELECT *, yellow_trips + green_trips + fhvhv_trips AS all_trips,
       CAST(fhvhv_trips AS DOUBLE) / (yellow_trips + green_trips + fhvhv_trips) AS fhvhv_share
FROM g
