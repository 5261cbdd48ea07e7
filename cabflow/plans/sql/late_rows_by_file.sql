-- Per landing file: rows, pickups before or after the file's month, and pickups outside the accepted range.
WITH t AS (
    SELECT 'yellow' AS service, source_file, tpep_pickup_datetime AS pickup FROM yellow_trips
    UNION ALL SELECT 'green', source_file, lpep_pickup_datetime FROM green_trips
    UNION ALL SELECT 'fhv', source_file, pickup_datetime FROM fhv_trips
    UNION ALL SELECT 'fhvhv', source_file, pickup_datetime FROM fhvhv_trips
),
m AS (
    SELECT *, make_timestamp(CAST(substr(source_file, length(source_file) - 14, 4) AS BIGINT),
                             CAST(substr(source_file, length(source_file) - 9, 2) AS BIGINT), 1, 0, 0, 0) AS file_start
    FROM t
)
SELECT service, source_file, count(*) AS rows,
       count(*) FILTER (WHERE pickup < file_start) AS before_month,
       count(*) FILTER (WHERE pickup >= file_start + INTERVAL 1 MONTH) AS after_month,
       count(*) FILTER (WHERE pickup < TIMESTAMP '2009-01-01 00:00:00' OR pickup > TIMESTAMP '2023-12-31 00:00:00') AS out_of_range
FROM m GROUP BY 1, 2
