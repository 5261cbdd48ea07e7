-- Yellow codes and passenger counts rounded half away from zero.
SELECT CAST(vendorid AS BIGINT) AS vendorid,
       CAST(round(CASE WHEN CAST(ratecodeid AS VARCHAR) ILIKE '%nan' THEN NULL ELSE ratecodeid END) AS BIGINT) AS ratecodeid,
       CAST(pulocationid AS BIGINT) AS pulocationid, CAST(dolocationid AS BIGINT) AS dolocationid,
       CAST(round(CASE WHEN CAST(passenger_count AS VARCHAR) ILIKE '%nan' THEN NULL ELSE passenger_count END) AS BIGINT) AS passenger_count,
       CAST(round(CASE WHEN CAST(payment_type AS VARCHAR) ILIKE '%nan' THEN NULL ELSE payment_type END) AS BIGINT) AS payment_type
FROM yellow_rows
