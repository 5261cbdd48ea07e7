-- Yellow pickup and dropoff times.
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime FROM yellow_rows
