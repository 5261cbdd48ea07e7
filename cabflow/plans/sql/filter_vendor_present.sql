-- Yellow rows with a vendor.
SELECT * FROM yellow_rows WHERE vendorid IS NOT NULL
