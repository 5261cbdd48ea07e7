-- Shared-ride requests and matches per company and month.
WITH g AS (
    SELECT company_name, date_trunc('month', pickup_datetime) AS revenue_month, count(*) AS trips,
           count(*) FILTER (WHERE shared_request_flag = 'Y') AS requested,
           count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS matched
    FROM fact_trips_fhvhv GROUP BY 1, 2
)
SELECT *, CASE WHEN requested != 0 THEN CAST(matched AS DOUBLE) / requested END AS match_rate FROM g
