-- For-hire trips per dispatching base and landing-file month, exact copies removed.
WITH d AS (SELECT DISTINCT * FROM fhv_trips)
SELECT dispatching_base_num,
       CAST(substr(source_file, length(source_file) - 14, 4) AS INTEGER) AS year,
       CAST(substr(source_file, length(source_file) - 9, 2) AS INTEGER) AS month,
       count(*) AS trips,
       count(*) FILTER (WHERE PUlocationID IS NOT NULL AND CAST(PUlocationID AS VARCHAR) NOT ILIKE '%nan') AS with_pickup_zone,
       count(*) FILTER (WHERE SR_Flag = 1) AS shared
FROM d GROUP BY 1, 2, 3
