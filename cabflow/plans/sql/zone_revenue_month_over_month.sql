-- Each mart row's total next to the same zone and service's previous calendar month.
SELECT m.revenue_zone, m.revenue_month, m.service_type, m.revenue_monthly_total_amount AS total,
       p.revenue_monthly_total_amount AS previous_total,
       CAST(m.revenue_monthly_total_amount - p.revenue_monthly_total_amount AS DECIMAL(38, 9)) AS change
FROM dm_monthly_zone_revenue m
LEFT JOIN dm_monthly_zone_revenue p
  ON p.revenue_zone = m.revenue_zone AND p.service_type = m.service_type
 AND p.revenue_month = m.revenue_month - INTERVAL 1 MONTH
