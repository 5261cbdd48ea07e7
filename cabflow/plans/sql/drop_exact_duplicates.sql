-- Yellow rows once per landing file, with the stored position of the first copy.
WITH positioned AS (
    SELECT *, row_number() OVER () - 1 AS pos FROM yellow_rows
)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
       store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_file,
       min(pos) AS _row
FROM positioned
GROUP BY ALL
