-- Yellow rows with their time columns as wall-clock timestamps (already stored so).
SELECT * FROM yellow_rows
