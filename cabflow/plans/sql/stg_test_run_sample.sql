-- Yellow staging in test-run mode: the 100 rows with the lowest trip keys.
SELECT * FROM stg_yellow_tripdata ORDER BY tripid LIMIT 100
