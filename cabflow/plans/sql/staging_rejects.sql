-- Staging input rows that staging drops, with the first reason that applies.
WITH y AS (
    SELECT 'yellow' AS service, source_file, VendorID AS vendorid, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
           store_and_fwd_flag, RatecodeID AS ratecodeid, PULocationID AS pulocationid, DOLocationID AS dolocationid,
           passenger_count, trip_distance, NULL::DOUBLE AS trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           NULL::DOUBLE AS ehail_fee, improvement_surcharge, total_amount, payment_type, congestion_surcharge, airport_fee
    FROM (SELECT DISTINCT * FROM yellow_trips)
),
g AS (
    SELECT 'green' AS service, source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
           store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID,
           passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           ehail_fee, improvement_surcharge, total_amount, payment_type, congestion_surcharge, NULL::DOUBLE
    FROM (SELECT DISTINCT * FROM green_trips)
),
raw AS (SELECT * FROM y UNION ALL SELECT * FROM g),
c AS (
    SELECT service, source_file, vendorid, pickup, fare_amount AS raw_fare,
           CASE WHEN CAST(fare_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE fare_amount END AS fare,
           dropoff, store_and_fwd_flag,
           CASE WHEN CAST(ratecodeid AS VARCHAR) ILIKE '%nan' THEN NULL ELSE ratecodeid END AS ratecodeid,
           pulocationid, dolocationid,
           coalesce(CASE WHEN CAST(passenger_count AS VARCHAR) ILIKE '%nan' THEN NULL ELSE passenger_count END, 0.0) AS passenger_count,
           CASE WHEN CAST(trip_distance AS VARCHAR) ILIKE '%nan' THEN NULL ELSE trip_distance END AS trip_distance,
           CASE WHEN CAST(trip_type AS VARCHAR) ILIKE '%nan' THEN NULL ELSE trip_type END AS trip_type,
           CASE WHEN CAST(extra AS VARCHAR) ILIKE '%nan' THEN NULL ELSE extra END AS extra,
           CASE WHEN CAST(mta_tax AS VARCHAR) ILIKE '%nan' THEN NULL ELSE mta_tax END AS mta_tax,
           CASE WHEN CAST(tip_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tip_amount END AS tip_amount,
           CASE WHEN CAST(tolls_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tolls_amount END AS tolls_amount,
           CASE WHEN CAST(ehail_fee AS VARCHAR) ILIKE '%nan' THEN NULL ELSE ehail_fee END AS ehail_fee,
           CASE WHEN CAST(improvement_surcharge AS VARCHAR) ILIKE '%nan' THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
           CASE WHEN CAST(total_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE total_amount END AS total_amount,
           CASE WHEN CAST(payment_type AS VARCHAR) ILIKE '%nan' THEN NULL ELSE payment_type END AS payment_type,
           CASE WHEN CAST(congestion_surcharge AS VARCHAR) ILIKE '%nan' THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
           CASE WHEN CAST(airport_fee AS VARCHAR) ILIKE '%nan' THEN NULL ELSE airport_fee END AS airport_fee
    FROM raw
),
flagged AS (
    SELECT *,
           CASE WHEN vendorid IS NULL THEN 'null_vendor'
                WHEN NOT coalesce(pickup BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00', false) THEN 'pickup_out_of_range'
                WHEN NOT coalesce(fare > 0, false) THEN 'fare_not_positive' END AS filter_reason
    FROM c
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY service, vendorid, pickup
        ORDER BY ratecodeid ASC NULLS LAST, pulocationid ASC NULLS LAST, dolocationid ASC NULLS LAST,
                 dropoff ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, passenger_count ASC NULLS LAST,
                 trip_distance ASC NULLS LAST, trip_type ASC NULLS LAST, fare ASC NULLS LAST,
                 extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST,
                 tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST, improvement_surcharge ASC NULLS LAST,
                 total_amount ASC NULLS LAST, payment_type ASC NULLS LAST, congestion_surcharge ASC NULLS LAST,
                 airport_fee ASC NULLS LAST, source_file ASC NULLS LAST
    ) AS rn
    FROM flagged WHERE filter_reason IS NULL
)
SELECT service, source_file, vendorid, pickup AS pickup_datetime, raw_fare AS fare_amount, filter_reason AS reason
FROM flagged WHERE filter_reason IS NOT NULL
UNION ALL
SELECT service, source_file, vendorid, pickup, raw_fare, 'duplicate_key' FROM ranked WHERE rn > 1
