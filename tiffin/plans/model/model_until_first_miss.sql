-- Where each menu and each delivery stands relative to the first of its kind without a parent.
-- uses: valid_menu_entries, accepted_deliveries, dm_restaurants, dm_orders, dm_couriers
WITH items AS (
    SELECT 'dm_products' AS job, read_id AS item_id, update_ts AS arrived,
           if(_id IN (SELECT restaurant_id FROM dm_restaurants), NULL, 'restaurant') AS missing,
           coalesce(new_products, 0) AS new_rows
    FROM restaurant_docs LEFT JOIN (
        SELECT read_id, count(*) AS new_products
        FROM (
            SELECT read_id FROM valid_menu_entries
            QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY update_ts, read_id) = 1
        )
        GROUP BY read_id
    ) USING (read_id)
    WHERE update_ts > TIMESTAMP '2022-01-01'
    UNION ALL
    SELECT 'fct_deliveries', record_id, pulled_at,
           CASE WHEN order_id NOT IN (SELECT order_key FROM dm_orders) THEN 'order'
                WHEN courier_id NOT IN (SELECT courier_id FROM dm_couriers) THEN 'courier' END,
           1
    FROM accepted_deliveries
), counted AS (
    SELECT *, count(missing) OVER (PARTITION BY job ORDER BY arrived, item_id) AS misses FROM items
)
SELECT job, item_id,
       CASE WHEN misses = 0 THEN 'loaded'
            WHEN misses = 1 AND missing IS NOT NULL THEN 'blocker'
            ELSE 'held' END AS state,
       missing, if(misses = 0, new_rows, 0) AS rows_added
FROM counted
