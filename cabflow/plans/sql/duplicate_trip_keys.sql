-- Trip keys held by several filtered staging input rows, with the number of different rows.
WITH y AS (
    SELECT DISTINCT * FROM yellow_trips
),
g AS (
    SELECT DISTINCT * FROM green_trips
),
yk AS (
    SELECT 'yellow' AS service, VendorID AS vendorid, tpep_pickup_datetime AS pickup,
           md5(CAST(ROW(tpep_dropoff_datetime,
               coalesce(CASE WHEN CAST(passenger_count AS VARCHAR) ILIKE '%nan' THEN NULL ELSE passenger_count END, 0.0),
               CASE WHEN CAST(trip_distance AS VARCHAR) ILIKE '%nan' THEN NULL ELSE trip_distance END,
               CASE WHEN CAST(RatecodeID AS VARCHAR) ILIKE '%nan' THEN NULL ELSE RatecodeID END,
               store_and_fwd_flag, PULocationID, DOLocationID,
               CASE WHEN CAST(payment_type AS VARCHAR) ILIKE '%nan' THEN NULL ELSE payment_type END,
               CASE WHEN CAST(fare_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE fare_amount END,
               CASE WHEN CAST(extra AS VARCHAR) ILIKE '%nan' THEN NULL ELSE extra END,
               CASE WHEN CAST(mta_tax AS VARCHAR) ILIKE '%nan' THEN NULL ELSE mta_tax END,
               CASE WHEN CAST(tip_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tip_amount END,
               CASE WHEN CAST(tolls_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tolls_amount END,
               CASE WHEN CAST(improvement_surcharge AS VARCHAR) ILIKE '%nan' THEN NULL ELSE improvement_surcharge END,
               CASE WHEN CAST(total_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE total_amount END,
               CASE WHEN CAST(congestion_surcharge AS VARCHAR) ILIKE '%nan' THEN NULL ELSE congestion_surcharge END,
               CASE WHEN CAST(airport_fee AS VARCHAR) ILIKE '%nan' THEN NULL ELSE airport_fee END) AS VARCHAR)) AS content
    FROM y
    WHERE VendorID IS NOT NULL
      AND tpep_pickup_datetime BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
      AND fare_amount > 0 AND CAST(fare_amount AS VARCHAR) NOT ILIKE '%nan'
),
gk AS (
    SELECT 'green' AS service, VendorID AS vendorid, lpep_pickup_datetime AS pickup,
           md5(CAST(ROW(lpep_dropoff_datetime, store_and_fwd_flag,
               CASE WHEN CAST(RatecodeID AS VARCHAR) ILIKE '%nan' THEN NULL ELSE RatecodeID END,
               PULocationID, DOLocationID,
               coalesce(CASE WHEN CAST(passenger_count AS VARCHAR) ILIKE '%nan' THEN NULL ELSE passenger_count END, 0.0),
               CASE WHEN CAST(trip_distance AS VARCHAR) ILIKE '%nan' THEN NULL ELSE trip_distance END,
               CASE WHEN CAST(fare_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE fare_amount END,
               CASE WHEN CAST(extra AS VARCHAR) ILIKE '%nan' THEN NULL ELSE extra END,
               CASE WHEN CAST(mta_tax AS VARCHAR) ILIKE '%nan' THEN NULL ELSE mta_tax END,
               CASE WHEN CAST(tip_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tip_amount END,
               CASE WHEN CAST(tolls_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tolls_amount END,
               CASE WHEN CAST(ehail_fee AS VARCHAR) ILIKE '%nan' THEN NULL ELSE ehail_fee END,
               CASE WHEN CAST(improvement_surcharge AS VARCHAR) ILIKE '%nan' THEN NULL ELSE improvement_surcharge END,
               CASE WHEN CAST(total_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE total_amount END,
               CASE WHEN CAST(payment_type AS VARCHAR) ILIKE '%nan' THEN NULL ELSE payment_type END,
               CASE WHEN CAST(trip_type AS VARCHAR) ILIKE '%nan' THEN NULL ELSE trip_type END,
               CASE WHEN CAST(congestion_surcharge AS VARCHAR) ILIKE '%nan' THEN NULL ELSE congestion_surcharge END) AS VARCHAR)) AS content
    FROM g
    WHERE VendorID IS NOT NULL
      AND lpep_pickup_datetime BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
      AND fare_amount > 0 AND CAST(fare_amount AS VARCHAR) NOT ILIKE '%nan'
),
k AS (SELECT * FROM yk UNION ALL SELECT * FROM gk)
SELECT service, vendorid, pickup AS pickup_datetime, count(*) AS rows, count(DISTINCT content) AS distinct_rows
FROM k GROUP BY 1, 2, 3 HAVING count(*) > 1
