-- Known zones without a pickup of a service in a month of that service's span.
WITH present AS (
    SELECT DISTINCT pickup_locationid AS locationid, service_type, date_trunc('month', pickup_datetime) AS revenue_month
    FROM fact_trips
),
spans AS (
    SELECT service_type, min(revenue_month) AS first_month, max(revenue_month) AS last_month FROM present GROUP BY 1
),
months AS (
    SELECT service_type, CAST(m AS TIMESTAMP) AS revenue_month
    FROM spans, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS t(m)
)
SELECT z.locationid, m.service_type, m.revenue_month, z.zone
FROM months m CROSS JOIN (SELECT locationid, zone FROM dim_zones WHERE borough != 'Unknown') z
WHERE NOT EXISTS (
    SELECT 1 FROM present p
    WHERE p.locationid = z.locationid AND p.service_type = m.service_type AND p.revenue_month = m.revenue_month
)
