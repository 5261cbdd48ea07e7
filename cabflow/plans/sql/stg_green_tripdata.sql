-- Staged green trips over the raw table green_trips: as yellow staging, with the
-- green time columns and with trip_type and ehail_fee taken from the raw row.
WITH cleaned AS (
    SELECT
        VendorID AS vendorid,
        lpep_pickup_datetime AS pickup,
        lpep_dropoff_datetime AS dropoff,
        store_and_fwd_flag,
        CASE WHEN CAST(RatecodeID AS VARCHAR) ILIKE '%nan' THEN NULL ELSE RatecodeID END AS ratecodeid,
        PULocationID AS pulocationid,
        DOLocationID AS dolocationid,
        coalesce(CASE WHEN CAST(passenger_count AS VARCHAR) ILIKE '%nan' THEN NULL ELSE passenger_count END, 0.0) AS passenger_count,
        CASE WHEN CAST(trip_distance AS VARCHAR) ILIKE '%nan' THEN NULL ELSE trip_distance END AS trip_distance,
        CASE WHEN CAST(fare_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE fare_amount END AS fare_amount,
        CASE WHEN CAST(extra AS VARCHAR) ILIKE '%nan' THEN NULL ELSE extra END AS extra,
        CASE WHEN CAST(mta_tax AS VARCHAR) ILIKE '%nan' THEN NULL ELSE mta_tax END AS mta_tax,
        CASE WHEN CAST(tip_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tip_amount END AS tip_amount,
        CASE WHEN CAST(tolls_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tolls_amount END AS tolls_amount,
        CASE WHEN CAST(ehail_fee AS VARCHAR) ILIKE '%nan' THEN NULL ELSE ehail_fee END AS ehail_fee,
        CASE WHEN CAST(improvement_surcharge AS VARCHAR) ILIKE '%nan' THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
        CASE WHEN CAST(total_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE total_amount END AS total_amount,
        CASE WHEN CAST(payment_type AS VARCHAR) ILIKE '%nan' THEN NULL ELSE payment_type END AS payment_type,
        CASE WHEN CAST(trip_type AS VARCHAR) ILIKE '%nan' THEN NULL ELSE trip_type END AS trip_type,
        CASE WHEN CAST(congestion_surcharge AS VARCHAR) ILIKE '%nan' THEN NULL ELSE congestion_surcharge END AS congestion_surcharge
    FROM green_trips
),
kept AS (
    SELECT *
    FROM cleaned
    WHERE vendorid IS NOT NULL
      AND pickup BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
      AND fare_amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, pickup
        ORDER BY ratecodeid ASC NULLS LAST, pulocationid ASC NULLS LAST, dolocationid ASC NULLS LAST,
                 dropoff ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, passenger_count ASC NULLS LAST,
                 trip_distance ASC NULLS LAST, trip_type ASC NULLS LAST, fare_amount ASC NULLS LAST,
                 extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST,
                 tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST, improvement_surcharge ASC NULLS LAST,
                 total_amount ASC NULLS LAST, payment_type ASC NULLS LAST, congestion_surcharge ASC NULLS LAST
    ) = 1
)
SELECT
    md5(coalesce(CAST(vendorid AS VARCHAR), '') || '-' || coalesce(strftime(pickup, '%Y-%m-%d %H:%M:%S') || '+00', '')) AS tripid,
    CAST(vendorid AS BIGINT) AS vendorid,
    CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.' END AS vendor_name,
    CAST(round(ratecodeid) AS BIGINT) AS ratecodeid,
    CAST(pulocationid AS BIGINT) AS pickup_locationid,
    CAST(dolocationid AS BIGINT) AS dropoff_locationid,
    pickup AS pickup_datetime,
    dropoff AS dropoff_datetime,
    store_and_fwd_flag,
    CAST(round(passenger_count) AS BIGINT) AS passenger_count,
    CAST(trip_distance AS DECIMAL(38, 9)) AS trip_distance,
    CAST(round(trip_type) AS BIGINT) AS trip_type,
    abs(CAST(fare_amount AS DECIMAL(38, 9))) AS fare_amount,
    abs(CAST(extra AS DECIMAL(38, 9))) AS extra,
    abs(CAST(mta_tax AS DECIMAL(38, 9))) AS mta_tax,
    abs(CAST(tip_amount AS DECIMAL(38, 9))) AS tip_amount,
    abs(CAST(tolls_amount AS DECIMAL(38, 9))) AS tolls_amount,
    abs(CAST(ehail_fee AS DECIMAL(38, 9))) AS ehail_fee,
    abs(CAST(improvement_surcharge AS DECIMAL(38, 9))) AS improvement_surcharge,
    abs(CAST(total_amount AS DECIMAL(38, 9))) AS total_amount,
    CAST(round(payment_type) AS BIGINT) AS payment_type,
    CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
        WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_description,
    abs(CAST(congestion_surcharge AS DECIMAL(38, 9))) AS congestion_surcharge
FROM kept
