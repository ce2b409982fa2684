-- The lines of the valid payments.
-- uses: vetted_payments
SELECT event_id, line_no::INTEGER AS line_no, event_ts, user_id, order_id, order_date,
       line.product_id AS product_id, line.quantity AS quantity,
       line.amounts[1] AS price, line.amounts[2] AS product_cost,
       line.amounts[3] AS bonus_payment, line.amounts[4] AS bonus_grant
FROM (
    SELECT *, unnest(lines) AS line, unnest(range(len(lines))) AS line_no
    FROM vetted_payments
    WHERE reason IS NULL
)
