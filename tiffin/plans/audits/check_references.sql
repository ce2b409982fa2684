-- The keys that are referred to but not in their dimension.
-- uses: final_orders, payment_lines, accepted_deliveries, dm_orders, dm_products, dm_couriers
SELECT relation, missing_key, count(*) AS child_rows
FROM (
    SELECT 'order_user' AS relation, user_key AS missing_key
    FROM final_orders ANTI JOIN dm_users ON user_id = user_key
    UNION ALL SELECT 'order_restaurant', restaurant_key
    FROM final_orders ANTI JOIN dm_restaurants ON restaurant_id = restaurant_key
    UNION ALL SELECT 'sale_order', order_id
    FROM payment_lines ANTI JOIN dm_orders ON order_key = order_id
    UNION ALL SELECT 'sale_product', product_id
    FROM payment_lines ANTI JOIN dm_products USING (product_id)
    UNION ALL SELECT 'delivery_order', order_id
    FROM accepted_deliveries ANTI JOIN dm_orders ON order_key = order_id
    UNION ALL SELECT 'delivery_courier', courier_id
    FROM accepted_deliveries ANTI JOIN dm_couriers USING (courier_id)
)
GROUP BY ALL
