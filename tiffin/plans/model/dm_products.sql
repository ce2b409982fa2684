-- Each product's first valid entry on the menu of a known restaurant.
-- uses: valid_menu_entries, dm_restaurants
SELECT read_id * 65536 + position AS id, product_id, product_name, product_price, restaurant_key,
       date_trunc('second', update_ts) AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM valid_menu_entries
WHERE restaurant_key IN (SELECT restaurant_id FROM dm_restaurants)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY update_ts, read_id, position) = 1
