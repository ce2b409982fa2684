-- The valid items that a full load leaves waiting.
-- uses: final_orders, payment_lines, accepted_deliveries, fct_product_sales, fct_deliveries
SELECT 'order' AS kind, order_key AS item_key,
       if(restaurant_key IN (SELECT restaurant_id FROM dm_restaurants), 'user', 'restaurant')
           AS missing,
       update_ts AS waiting_since
FROM final_orders ANTI JOIN dm_orders USING (order_key)
UNION ALL
SELECT DISTINCT 'payment', event_id::VARCHAR,
       if(order_id IN (SELECT order_key FROM dm_orders), 'product', 'order'), event_ts
FROM payment_lines ANTI JOIN fct_product_sales USING (event_id)
UNION ALL
SELECT 'delivery', delivery_id,
       if(order_id IN (SELECT order_key FROM dm_orders), 'courier', 'order'), pulled_at
FROM accepted_deliveries ANTI JOIN fct_deliveries ON delivery_key = delivery_id
