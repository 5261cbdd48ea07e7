-- Every yellow landing file in the lake.
SELECT * FROM yellow_lake
