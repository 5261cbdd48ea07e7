-- Raw taxi rows without a vendor.
SELECT 'yellow' AS service, source_file, tpep_pickup_datetime AS pickup_datetime, fare_amount FROM yellow_trips WHERE VendorID IS NULL
UNION ALL
SELECT 'green', source_file, lpep_pickup_datetime, fare_amount FROM green_trips WHERE VendorID IS NULL
