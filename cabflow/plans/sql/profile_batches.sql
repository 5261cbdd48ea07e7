-- Per landing file of each service: rows, distinct rows, exact copies and column count.
WITH raw AS (
    SELECT 'yellow' AS service, source_file, count(*) AS rows_raw FROM yellow_trips GROUP BY 2
    UNION ALL SELECT 'green', source_file, count(*) FROM green_trips GROUP BY 2
    UNION ALL SELECT 'fhv', source_file, count(*) FROM fhv_trips GROUP BY 2
    UNION ALL SELECT 'fhvhv', source_file, count(*) FROM fhvhv_trips GROUP BY 2
),
kept AS (
    SELECT 'yellow' AS service, source_file, count(*) AS rows_kept FROM (SELECT DISTINCT * FROM yellow_trips) GROUP BY 2
    UNION ALL SELECT 'green', source_file, count(*) FROM (SELECT DISTINCT * FROM green_trips) GROUP BY 2
    UNION ALL SELECT 'fhv', source_file, count(*) FROM (SELECT DISTINCT * FROM fhv_trips) GROUP BY 2
    UNION ALL SELECT 'fhvhv', source_file, count(*) FROM (SELECT DISTINCT * FROM fhvhv_trips) GROUP BY 2
)
SELECT r.service, r.source_file,
       CAST(regexp_extract(r.source_file, '_(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) AS year,
       CAST(regexp_extract(r.source_file, '_(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER) AS month,
       r.rows_raw, k.rows_kept, r.rows_raw - k.rows_kept AS exact_duplicates,
       CAST(CASE r.service WHEN 'yellow' THEN 19 WHEN 'green' THEN 20 WHEN 'fhv' THEN 7 ELSE 24 END AS INTEGER) AS column_count
FROM raw r JOIN kept k ON r.service = k.service AND r.source_file = k.source_file
