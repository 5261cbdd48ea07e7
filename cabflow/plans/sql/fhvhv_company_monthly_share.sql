-- High-volume trips, totals and trip share per month and company.
WITH g AS (
    SELECT date_trunc('month', pickup_datetime) AS revenue_month, company_name, count(*) AS trips,
           sum(total_amount) AS total
    FROM fact_trips_fhvhv GROUP BY 1, 2
)
SELECT *, CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY revenue_month) AS trip_share FROM g
