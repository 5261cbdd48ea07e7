-- The first two kept rows of each landed yellow month.
SELECT * FROM yellow_lake WHERE trip_id <= 2
