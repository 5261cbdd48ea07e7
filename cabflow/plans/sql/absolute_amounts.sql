-- Yellow money columns as non-negative decimal(38,9); NaN is missing.
SELECT abs(fare_amount) AS fare_amount, abs(extra) AS extra, abs(mta_tax) AS mta_tax, abs(tip_amount) AS tip_amount,
       abs(tolls_amount) AS tolls_amount, abs(improvement_surcharge) AS improvement_surcharge,
       abs(total_amount) AS total_amount, abs(congestion_surcharge) AS congestion_surcharge
FROM cast_numeric
