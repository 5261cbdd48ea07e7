-- Zones with a known borough.
SELECT * FROM dim_zones WHERE borough != 'Unknown'
