-- Yellow pickups with the first instant of their month.
SELECT tpep_pickup_datetime AS pickup_datetime, date_trunc('month', tpep_pickup_datetime) AS revenue_month FROM yellow_rows
