-- Wheelchair-accessible requests, served requests and unrequested accessible trips.
WITH g AS (
    SELECT company_name, date_trunc('month', pickup_datetime) AS revenue_month,
           count(*) FILTER (WHERE wav_request_flag = 'Y') AS wav_requested,
           count(*) FILTER (WHERE wav_request_flag = 'Y' AND wav_match_flag = 'Y') AS wav_served,
           count(*) FILTER (WHERE coalesce(wav_request_flag, '') != 'Y' AND wav_match_flag = 'Y') AS unrequested_wav
    FROM fact_trips_fhvhv GROUP BY 1, 2
)
SELECT *, CASE WHEN wav_requested != 0 THEN CAST(wav_served AS DOUBLE) / wav_requested END AS fulfilment FROM g
