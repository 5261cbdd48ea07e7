-- Yellow distance and money as decimal(38,9); NaN is missing.
SELECT CAST(CASE WHEN CAST(trip_distance AS VARCHAR) ILIKE '%nan' THEN NULL ELSE trip_distance END AS DECIMAL(38, 9)) AS trip_distance,
       CAST(CASE WHEN CAST(fare_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE fare_amount END AS DECIMAL(38, 9)) AS fare_amount,
       CAST(CASE WHEN CAST(extra AS VARCHAR) ILIKE '%nan' THEN NULL ELSE extra END AS DECIMAL(38, 9)) AS extra,
       CAST(CASE WHEN CAST(mta_tax AS VARCHAR) ILIKE '%nan' THEN NULL ELSE mta_tax END AS DECIMAL(38, 9)) AS mta_tax,
       CAST(CASE WHEN CAST(tip_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tip_amount END AS DECIMAL(38, 9)) AS tip_amount,
       CAST(CASE WHEN CAST(tolls_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tolls_amount END AS DECIMAL(38, 9)) AS tolls_amount,
       CAST(CASE WHEN CAST(improvement_surcharge AS VARCHAR) ILIKE '%nan' THEN NULL ELSE improvement_surcharge END AS DECIMAL(38, 9)) AS improvement_surcharge,
       CAST(CASE WHEN CAST(total_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE total_amount END AS DECIMAL(38, 9)) AS total_amount,
       CAST(CASE WHEN CAST(congestion_surcharge AS VARCHAR) ILIKE '%nan' THEN NULL ELSE congestion_surcharge END AS DECIMAL(38, 9)) AS congestion_surcharge
FROM yellow_rows
