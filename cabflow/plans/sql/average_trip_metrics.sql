-- The mart's mean passenger count and distance.
SELECT revenue_zone, revenue_month, service_type, avg_montly_passenger_count, avg_montly_trip_distance FROM dm_monthly_zone_revenue
