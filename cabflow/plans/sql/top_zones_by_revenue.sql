-- Ten zones with the largest monthly total per month and service.
WITH r AS (
    SELECT revenue_month, service_type,
           CAST(row_number() OVER (PARTITION BY revenue_month, service_type
                ORDER BY revenue_monthly_total_amount DESC NULLS LAST, revenue_zone ASC) AS INTEGER) AS rank,
           revenue_zone, revenue_monthly_total_amount AS total, total_monthly_trips AS trips
    FROM dm_monthly_zone_revenue
)
SELECT * FROM r WHERE rank <= 10
