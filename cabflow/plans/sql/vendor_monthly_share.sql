-- Trips and trip share per service, month and vendor.
WITH g AS (
    SELECT service_type, date_trunc('month', pickup_datetime) AS revenue_month, vendorid, count(*) AS trips
    FROM fact_trips GROUP BY 1, 2, 3
)
SELECT service_type, revenue_month, vendorid,
       CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.' END AS vendor_name,
       trips, CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY service_type, revenue_month) AS trip_share
FROM g
