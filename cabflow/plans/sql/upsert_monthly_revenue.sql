-- Merging the later files into the earlier mart gives the mart of a full rebuild.
SELECT * FROM dm_monthly_zone_revenue
