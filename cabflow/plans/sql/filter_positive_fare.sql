-- Yellow rows with a fare above 0 (NaN is missing).
SELECT * FROM yellow_rows WHERE fare_amount > 0 AND CAST(fare_amount AS VARCHAR) NOT ILIKE '%nan'
