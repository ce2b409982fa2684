-- Sales lines with their dimensions.
-- uses: fct_product_sales, dm_orders, dm_restaurants, dm_products
SELECT event_id, line_no, order_key, order_status, order_ts::DATE AS order_day, restaurant_id,
       restaurant_name, product_name, total_sum, bonus_payment, bonus_grant
FROM fct_product_sales
JOIN dm_orders USING (order_key)
JOIN dm_restaurants ON restaurant_id = dm_orders.restaurant_key
JOIN dm_products ON product_id = product_key
