-- The courier months whose tier differs from the month before.
-- uses: priced_deliveries
WITH months AS (SELECT DISTINCT courier_key, month_start, tier, deliveries FROM priced_deliveries)
SELECT later.courier_key AS courier_id, later.month_start, earlier.tier AS previous_tier,
       later.tier, later.deliveries
FROM months AS later
JOIN months AS earlier
  ON earlier.courier_key = later.courier_key
 AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
WHERE earlier.tier <> later.tier
