-- The mart's nine revenue sums.
SELECT revenue_zone, revenue_month, service_type, revenue_monthly_fare, revenue_monthly_extra,
       revenue_monthly_mta_tax, revenue_monthly_tip_amount, revenue_monthly_tolls_amount,
       revenue_monthly_ehail_fee, revenue_monthly_improvement_surcharge, revenue_monthly_total_amount,
       revenue_monthly_congestion_surcharge
FROM dm_monthly_zone_revenue
