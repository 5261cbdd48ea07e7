-- Raw yellow trip keys held by more than one row.
SELECT tripid, count(*) AS n_records FROM surrogate_key WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1
