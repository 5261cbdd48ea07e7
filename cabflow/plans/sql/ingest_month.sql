-- One landed month (yellow, January 2021).
SELECT * FROM yellow_lake WHERE year = 2021 AND month = 1
