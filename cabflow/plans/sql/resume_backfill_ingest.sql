-- A resumed backfill leaves the same lake as one clean run.
SELECT * FROM yellow_lake
