-- Raw yellow rows without a vendor.
SELECT * FROM yellow_rows WHERE vendorid IS NULL
