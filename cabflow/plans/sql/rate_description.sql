-- Rounded yellow rate codes with their descriptions.
SELECT ratecodeid, CASE ratecodeid WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
       WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' END AS rate_description
FROM (SELECT DISTINCT CAST(round(CASE WHEN CAST(RatecodeID AS VARCHAR) ILIKE '%nan' THEN NULL ELSE RatecodeID END) AS BIGINT) AS ratecodeid FROM yellow_trips)
