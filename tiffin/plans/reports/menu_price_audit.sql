-- The payment lines that differ from the menu in force.
-- uses: payment_lines, final_orders, menu_versions, menu_offers
SELECT event_id, line_no, line.product_id, price AS charged_price, product_price AS menu_price,
       CASE WHEN menu.read_id IS NULL THEN 'no_menu'
            WHEN product_price IS NULL THEN 'not_offered'
            ELSE 'price_differs' END AS finding
FROM payment_lines AS line
JOIN final_orders AS placed ON order_key = order_id
LEFT JOIN menu_versions AS menu
  ON menu.restaurant_key = placed.restaurant_key
 AND menu.update_ts <= order_ts AND order_ts < coalesce(menu.next_ts, 'infinity')
LEFT JOIN menu_offers AS offer
  ON offer.read_id = menu.read_id AND offer.product_id = line.product_id
WHERE price IS DISTINCT FROM product_price
