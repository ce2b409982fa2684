-- Delivery facts with their dimensions.
-- uses: fct_deliveries, dm_orders, dm_couriers, dm_deliveries
SELECT delivery_key, order_key, courier_id, courier_name, order_ts, delivery_ts,
       year(order_ts)::INTEGER AS order_year, month(order_ts)::INTEGER AS order_month,
       rate, tip_sum, total_sum
FROM fct_deliveries
JOIN dm_orders USING (order_key)
JOIN dm_couriers ON courier_id = courier_key
JOIN dm_deliveries ON delivery_id = delivery_key
