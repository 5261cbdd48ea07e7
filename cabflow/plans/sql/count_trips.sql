-- The mart's trip counts.
SELECT revenue_zone, revenue_month, service_type, total_monthly_trips FROM dm_monthly_zone_revenue
