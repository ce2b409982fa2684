-- What each menu offers: its first valid entry for every product.
-- uses: menu_versions, valid_menu_entries
FROM menu_versions JOIN valid_menu_entries USING (restaurant_key, update_ts, read_id)
QUALIFY row_number() OVER (PARTITION BY read_id, product_id ORDER BY position) = 1
