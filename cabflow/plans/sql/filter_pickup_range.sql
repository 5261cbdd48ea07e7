-- Yellow rows picked up from 2009-01-01 00:00:00 to 2023-12-31 00:00:00 inclusive.
SELECT * FROM yellow_rows WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
