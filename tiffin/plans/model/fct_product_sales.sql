-- The lines of the payments whose order and products are all known.
-- uses: payment_lines, dm_orders, dm_products
SELECT event_id, line_no, order_id AS order_key, product_id AS product_key, quantity AS count,
       price, product_cost AS total_sum, bonus_payment, bonus_grant
FROM payment_lines
WHERE order_id IN (SELECT order_key FROM dm_orders)
  AND event_id NOT IN (
      SELECT event_id FROM payment_lines
      WHERE product_id NOT IN (SELECT product_id FROM dm_products))
