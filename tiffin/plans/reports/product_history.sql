-- Runs of consecutive menus that offer a product at one name and price.
-- uses: menu_offers
SELECT restaurant_key AS restaurant_id, product_id, min(update_ts) AS active_from,
       coalesce(last(next_ts ORDER BY update_ts), TIMESTAMP '2099-12-31') AS active_to,
       product_name, product_price
FROM (
    SELECT *, version_no - row_number() OVER (
               PARTITION BY restaurant_key, product_id, product_name, product_price
               ORDER BY version_no) AS run
    FROM menu_offers
)
GROUP BY restaurant_key, product_id, product_name, product_price, run
