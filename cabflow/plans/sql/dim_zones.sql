-- Zone dimension over taxi_zones: service zone 'Boro' relabelled 'Green'.
SELECT
    CAST(LocationID AS BIGINT) AS locationid,
    Borough AS borough,
    Zone AS zone,
    replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
