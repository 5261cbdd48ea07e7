-- Raw yellow trip keys.
SELECT vendorid, tpep_pickup_datetime AS pickup_datetime,
       md5(coalesce(CAST(vendorid AS VARCHAR), '') || '-' || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') || '+00', '')) AS tripid
FROM yellow_rows
