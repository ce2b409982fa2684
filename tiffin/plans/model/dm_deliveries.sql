-- The time and address of every accepted delivery.
-- uses: accepted_deliveries
SELECT record_id AS id, delivery_id, delivered_at AS delivery_ts, address FROM accepted_deliveries
