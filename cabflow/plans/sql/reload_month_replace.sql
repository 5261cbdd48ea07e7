-- The raw table's yellow January 2021 after a replacing reload: the month once, passenger counts filled.
SELECT * REPLACE (CASE WHEN passenger_count IS NULL OR CAST(passenger_count AS VARCHAR) ILIKE '%nan' THEN 0.0 ELSE passenger_count END AS passenger_count)
FROM yellow_lake WHERE year = 2021 AND month = 1
