-- High-volume licence numbers with their companies (exact text).
SELECT hvfhs_license_num, CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
       WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS company_name
FROM (SELECT DISTINCT hvfhs_license_num FROM fhvhv_trips)
