-- The yellow raw table after loading every landed month once.
SELECT * REPLACE (CASE WHEN passenger_count IS NULL OR CAST(passenger_count AS VARCHAR) ILIKE '%nan' THEN 0.0 ELSE passenger_count END AS passenger_count)
FROM yellow_lake
