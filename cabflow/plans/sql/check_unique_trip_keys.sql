-- Raw taxi trip keys held by more than one raw row.
WITH t AS (
    SELECT 'yellow' AS service, VendorID AS vendorid, tpep_pickup_datetime AS pickup FROM yellow_trips
    UNION ALL SELECT 'green', VendorID, lpep_pickup_datetime FROM green_trips
)
SELECT service,
       md5(coalesce(CAST(vendorid AS VARCHAR), '') || '-' || coalesce(strftime(pickup, '%Y-%m-%d %H:%M:%S') || '+00', '')) AS tripid,
       vendorid, pickup AS pickup_datetime, count(*) AS occurrences
FROM t GROUP BY service, vendorid, pickup HAVING count(*) > 1
