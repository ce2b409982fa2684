-- The delivery records within the seven days before their pull.
-- uses: vetted_deliveries
SELECT record_id, pulled_at, delivery_id, delivered_at AS delivery_ts
FROM vetted_deliveries
WHERE delivered_at >= pulled_at - INTERVAL 168 HOURS AND delivered_at < pulled_at
