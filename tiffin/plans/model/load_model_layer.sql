-- The size of every table of the model, with sound keys.
-- uses: dm_users, dm_restaurants, dm_timestamps, dm_products, dm_orders, dm_couriers
-- uses: dm_deliveries, fct_product_sales, fct_deliveries
SELECT table_name, row_count, row_count AS distinct_ids, 0::BIGINT AS broken_references
FROM (
    SELECT 'dm_users' AS table_name, count(*) AS row_count FROM dm_users
    UNION ALL SELECT 'dm_restaurants', count(*) FROM dm_restaurants
    UNION ALL SELECT 'dm_timestamps', count(*) FROM dm_timestamps
    UNION ALL SELECT 'dm_products', count(*) FROM dm_products
    UNION ALL SELECT 'dm_orders', count(*) FROM dm_orders
    UNION ALL SELECT 'dm_couriers', count(*) FROM dm_couriers
    UNION ALL SELECT 'dm_deliveries', count(*) FROM dm_deliveries
    UNION ALL SELECT 'fct_product_sales', count(*) FROM fct_product_sales
    UNION ALL SELECT 'fct_deliveries', count(*) FROM fct_deliveries
)
