-- Staged high-volume trips over fhvhv_trips: one row per (licence, base, request,
-- pickup) chosen by the survivor order, NULL keys forming their own groups.
WITH cleaned AS (
    SELECT
        hvfhs_license_num, dispatching_base_num, originating_base_num,
        request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime,
        PULocationID AS pulocationid, DOLocationID AS dolocationid,
        CASE WHEN CAST(trip_miles AS VARCHAR) ILIKE '%nan' THEN NULL ELSE trip_miles END AS trip_miles,
        trip_time,
        CASE WHEN CAST(base_passenger_fare AS VARCHAR) ILIKE '%nan' THEN NULL ELSE base_passenger_fare END AS base_passenger_fare,
        CASE WHEN CAST(tolls AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tolls END AS tolls,
        CASE WHEN CAST(bcf AS VARCHAR) ILIKE '%nan' THEN NULL ELSE bcf END AS bcf,
        CASE WHEN CAST(sales_tax AS VARCHAR) ILIKE '%nan' THEN NULL ELSE sales_tax END AS sales_tax,
        CASE WHEN CAST(congestion_surcharge AS VARCHAR) ILIKE '%nan' THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
        CASE WHEN CAST(airport_fee AS VARCHAR) ILIKE '%nan' THEN NULL ELSE airport_fee END AS airport_fee,
        CASE WHEN CAST(tips AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tips END AS tips,
        CASE WHEN CAST(driver_pay AS VARCHAR) ILIKE '%nan' THEN NULL ELSE driver_pay END AS driver_pay,
        shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag
    FROM fhvhv_trips
),
kept AS (
    SELECT *
    FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY hvfhs_license_num, dispatching_base_num, request_datetime, pickup_datetime
        ORDER BY dropoff_datetime ASC NULLS LAST, on_scene_datetime ASC NULLS LAST,
                 originating_base_num ASC NULLS LAST, pulocationid ASC NULLS LAST,
                 dolocationid ASC NULLS LAST, trip_miles ASC NULLS LAST, trip_time ASC NULLS LAST,
                 base_passenger_fare ASC NULLS LAST, tolls ASC NULLS LAST, bcf ASC NULLS LAST,
                 sales_tax ASC NULLS LAST, congestion_surcharge ASC NULLS LAST,
                 airport_fee ASC NULLS LAST, tips ASC NULLS LAST, driver_pay ASC NULLS LAST,
                 shared_request_flag ASC NULLS LAST, shared_match_flag ASC NULLS LAST,
                 access_a_ride_flag ASC NULLS LAST, wav_request_flag ASC NULLS LAST,
                 wav_match_flag ASC NULLS LAST
    ) = 1
)
SELECT
    md5(coalesce(hvfhs_license_num, '') || '-' || coalesce(dispatching_base_num, '') || '-'
        || coalesce(strftime(request_datetime, '%Y-%m-%d %H:%M:%S') || '+00', '') || '-'
        || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') || '+00', '')) AS tripid,
    hvfhs_license_num,
    CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
        WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS company_name,
    dispatching_base_num, pickup_datetime, dropoff_datetime, request_datetime, on_scene_datetime,
    CAST(trip_miles AS DECIMAL(38, 9)) AS trip_miles,
    CAST(trip_time AS BIGINT) AS trip_time,
    originating_base_num,
    CAST(pulocationid AS BIGINT) AS pickup_locationid,
    CAST(dolocationid AS BIGINT) AS dropoff_locationid,
    CAST(base_passenger_fare AS DECIMAL(38, 9)) AS base_passenger_fare,
    CAST(tolls AS DECIMAL(38, 9)) AS tolls,
    CAST(bcf AS DECIMAL(38, 9)) AS bcf,
    CAST(sales_tax AS DECIMAL(38, 9)) AS sales_tax,
    CAST(congestion_surcharge AS DECIMAL(38, 9)) AS congestion_surcharge,
    CAST(airport_fee AS DECIMAL(38, 9)) AS airport_fee,
    CAST(tips AS DECIMAL(38, 9)) AS tips,
    CAST(driver_pay AS DECIMAL(38, 9)) AS driver_pay,
    CAST(CAST(base_passenger_fare AS DECIMAL(28, 9)) - CAST(driver_pay AS DECIMAL(28, 9)) AS DECIMAL(38, 9)) AS company_pay,
    CAST(coalesce(CAST(base_passenger_fare AS DECIMAL(28, 9)), 0) + coalesce(CAST(tolls AS DECIMAL(28, 9)), 0)
        + coalesce(CAST(bcf AS DECIMAL(28, 9)), 0) + coalesce(CAST(sales_tax AS DECIMAL(28, 9)), 0)
        + coalesce(CAST(congestion_surcharge AS DECIMAL(28, 9)), 0) + coalesce(CAST(airport_fee AS DECIMAL(28, 9)), 0)
        + coalesce(CAST(tips AS DECIMAL(28, 9)), 0) AS DECIMAL(38, 9)) AS total_amount,
    shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag
FROM kept
