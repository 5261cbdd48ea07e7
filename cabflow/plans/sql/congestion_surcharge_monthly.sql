-- Trips charged the congestion surcharge and the amount collected per service and month.
WITH t AS (
    SELECT service_type, pickup_datetime, congestion_surcharge FROM fact_trips
    UNION ALL
    SELECT 'FHVHV', pickup_datetime, congestion_surcharge FROM fact_trips_fhvhv
)
SELECT service_type, date_trunc('month', pickup_datetime) AS revenue_month, count(*) AS trips,
       count(*) FILTER (WHERE congestion_surcharge > 0) AS charged, sum(congestion_surcharge) AS collected,
       count(*) FILTER (WHERE congestion_surcharge IS NULL) AS missing
FROM t GROUP BY 1, 2
