-- The mart's groups.
SELECT revenue_zone, revenue_month, service_type FROM dm_monthly_zone_revenue
