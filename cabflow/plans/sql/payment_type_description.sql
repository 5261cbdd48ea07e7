-- Raw yellow payment codes with their descriptions.
SELECT payment_type, CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
       WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_description
FROM (SELECT DISTINCT CASE WHEN CAST(payment_type AS VARCHAR) ILIKE '%nan' THEN NULL ELSE payment_type END AS payment_type FROM yellow_trips)
