-- Rows a load of every yellow lake month appends, missing passenger counts set to 0.
SELECT * REPLACE (CASE WHEN passenger_count IS NULL OR CAST(passenger_count AS VARCHAR) ILIKE '%nan' THEN 0.0 ELSE passenger_count END AS passenger_count)
FROM yellow_lake
