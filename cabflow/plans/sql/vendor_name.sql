-- Vendor codes of both taxi feeds with their names.
SELECT vendorid, CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.' END AS vendor_name
FROM (SELECT VendorID AS vendorid FROM yellow_trips UNION SELECT VendorID FROM green_trips)
