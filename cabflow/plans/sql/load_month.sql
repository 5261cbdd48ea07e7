-- Rows one load of yellow January 2021 appends: the lake month with missing passenger counts set to 0.
SELECT * REPLACE (CASE WHEN passenger_count IS NULL OR CAST(passenger_count AS VARCHAR) ILIKE '%nan' THEN 0.0 ELSE passenger_count END AS passenger_count)
FROM yellow_lake WHERE year = 2021 AND month = 1
