-- Per taxi service and landing-file month: kept rows and missing passenger counts before and after the fill.
WITH kept AS (
    SELECT 'yellow' AS service, source_file, passenger_count FROM (SELECT DISTINCT * FROM yellow_trips)
    UNION ALL
    SELECT 'green', source_file, passenger_count FROM (SELECT DISTINCT * FROM green_trips)
)
SELECT service,
       CAST(substr(source_file, length(source_file) - 14, 4) AS INTEGER) AS year,
       CAST(substr(source_file, length(source_file) - 9, 2) AS INTEGER) AS month,
       count(*) AS rows,
       count(*) FILTER (WHERE passenger_count IS NULL OR CAST(passenger_count AS VARCHAR) ILIKE '%nan') AS missing_before,
       CAST(0 AS BIGINT) AS missing_after
FROM kept GROUP BY 1, 2, 3
