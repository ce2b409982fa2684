-- The closed orders without a delivery within 90 minutes.
-- uses: final_orders, accepted_deliveries
SELECT order_key, restaurant_key, order_ts, min(delivered_at) AS first_delivery_ts,
       if(first_delivery_ts IS NULL, 'missing', 'slow') AS finding
FROM final_orders LEFT JOIN accepted_deliveries ON order_id = order_key
WHERE order_status = 'CLOSED'
GROUP BY order_key, restaurant_key, order_ts
HAVING first_delivery_ts IS NULL OR first_delivery_ts > order_ts + INTERVAL 90 MINUTES
