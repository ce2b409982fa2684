-- The accepted deliveries whose order and courier are known.
-- uses: accepted_deliveries, dm_orders, dm_couriers
SELECT delivery_id AS delivery_key, order_id AS order_key, courier_id AS courier_key, rate, tip_sum,
       order_sum AS total_sum
FROM accepted_deliveries
WHERE order_id IN (SELECT order_key FROM dm_orders)
  AND courier_id IN (SELECT courier_id FROM dm_couriers)
