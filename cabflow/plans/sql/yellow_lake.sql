-- The yellow lake after a full backfill: per landing file, exact copies removed
-- (first copy kept), rows numbered 1..n in stored order, year and month of the file.
WITH positioned AS (
    SELECT *, row_number() OVER () AS pos FROM yellow_trips
),
firsts AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
           extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           congestion_surcharge, airport_fee, source_file, min(pos) AS pos
    FROM positioned
    GROUP BY ALL
)
SELECT VendorID AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS ratecodeid, store_and_fwd_flag, PULocationID AS pulocationid, DOLocationID AS dolocationid,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, airport_fee,
       row_number() OVER (PARTITION BY source_file ORDER BY pos) AS trip_id,
       CAST(substr(source_file, 17, 4) AS INTEGER) AS year,
       CAST(substr(source_file, 22, 2) AS INTEGER) AS month
FROM firsts
