-- Staged yellow payment types outside 1 to 6, with their row counts.
SELECT payment_type, count(*) AS n_records FROM stg_yellow_tripdata
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 1
