-- The payments with the same order and lines as an earlier one.
-- uses: payment_lines
SELECT event_id, min(event_id) OVER (PARTITION BY order_id, basket) AS original_event_id,
       order_id, amount
FROM (
    SELECT event_id, order_id, sum(product_cost)::DECIMAL(24, 2) AS amount,
           list_sort(list((product_id, quantity, product_cost))) AS basket
    FROM payment_lines
    GROUP BY event_id, order_id
)
QUALIFY event_id > original_event_id
