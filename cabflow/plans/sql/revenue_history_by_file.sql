-- Taxi trips and revenue per pickup month by the landing file that first brought each trip.
WITH files AS (
    SELECT 'Yellow' AS service_type, VendorID AS vendorid, tpep_pickup_datetime AS pickup, min(source_file) AS first_file
    FROM yellow_trips WHERE fare_amount > 0 AND CAST(fare_amount AS VARCHAR) NOT ILIKE '%nan' GROUP BY ALL
    UNION ALL
    SELECT 'Green', VendorID, lpep_pickup_datetime, min(source_file)
    FROM green_trips WHERE fare_amount > 0 AND CAST(fare_amount AS VARCHAR) NOT ILIKE '%nan' GROUP BY ALL
),
staged AS (
    SELECT 'Yellow' AS service_type, vendorid, pickup_datetime, total_amount FROM stg_yellow_tripdata
    UNION ALL SELECT 'Green', vendorid, pickup_datetime, total_amount FROM stg_green_tripdata
),
arrived AS (
    SELECT s.service_type, date_trunc('month', CAST(s.pickup_datetime AS TIMESTAMP)) AS revenue_month, s.total_amount,
           strptime(substr(f.first_file, length(f.first_file) - 14, 7), '%Y-%m') AS file_month
    FROM staged s JOIN files f ON s.service_type = f.service_type AND s.vendorid = f.vendorid AND s.pickup_datetime = f.pickup
),
by_file AS (
    SELECT service_type, revenue_month, file_month, count(*) AS new_trips, sum(total_amount) AS new_total FROM arrived GROUP BY ALL
)
SELECT service_type, CAST(revenue_month AS TIMESTAMP) AS revenue_month, file_month, new_trips,
       CAST(sum(new_trips) OVER w AS BIGINT) AS trips_so_far,
       CAST(new_total AS DECIMAL(38, 9)) AS new_total, CAST(sum(new_total) OVER w AS DECIMAL(38, 9)) AS total_so_far
FROM by_file
WINDOW w AS (PARTITION BY service_type, revenue_month ORDER BY file_month ROWS UNBOUNDED PRECEDING)
