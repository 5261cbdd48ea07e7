-- One landed month read back from the lake.
SELECT * FROM yellow_lake WHERE year = 2021 AND month = 1
