-- Rounded raw payment codes outside 1 to 6, with their row counts.
WITH t AS (
    SELECT 'yellow' AS service, payment_type FROM yellow_trips
    UNION ALL SELECT 'green', payment_type FROM green_trips
),
c AS (
    SELECT service, CAST(round(CASE WHEN CAST(payment_type AS VARCHAR) ILIKE '%nan' THEN NULL ELSE payment_type END) AS BIGINT) AS payment_type FROM t
)
SELECT service, payment_type, count(*) AS rows
FROM c WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY 1, 2
