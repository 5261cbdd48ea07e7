-- Yellow landing rows with the year and month of their landing file.
SELECT *, CAST(substr(source_file, 17, 4) AS INTEGER) AS year, CAST(substr(source_file, 22, 2) AS INTEGER) AS month
FROM yellow_rows
