-- Fact rows and totals next to the mart's sums per service and month.
WITH f AS (
    SELECT service_type, date_trunc('month', pickup_datetime) AS revenue_month, count(*) AS fact_trips,
           sum(total_amount) AS fact_total
    FROM fact_trips GROUP BY 1, 2
),
m AS (
    SELECT service_type, revenue_month, sum(total_monthly_trips) AS mart_trips,
           sum(revenue_monthly_total_amount) AS mart_total
    FROM dm_monthly_zone_revenue GROUP BY 1, 2
)
SELECT coalesce(f.service_type, m.service_type) AS service_type,
       coalesce(f.revenue_month, m.revenue_month) AS revenue_month,
       f.fact_trips, CAST(m.mart_trips AS BIGINT) AS mart_trips,
       CAST(f.fact_total AS DECIMAL(38, 9)) AS fact_total, CAST(m.mart_total AS DECIMAL(38, 9)) AS mart_total,
       coalesce(f.fact_trips = m.mart_trips AND f.fact_total IS NOT DISTINCT FROM m.mart_total, false) AS matches
FROM f FULL OUTER JOIN m ON f.service_type = m.service_type AND f.revenue_month = m.revenue_month
