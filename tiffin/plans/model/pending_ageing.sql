-- The waiting items and their value, by cause and first month of the wait.
-- uses: pending_rows, payment_lines, accepted_deliveries
SELECT kind, missing, date_trunc('month', waiting_since)::DATE AS since_month, count(*) AS items,
       sum(worth)::DECIMAL(24, 2) AS amount, min(waiting_since) AS oldest
FROM pending_rows
LEFT JOIN (
    SELECT 'payment' AS kind, event_id::VARCHAR AS item_key, sum(product_cost) AS worth
    FROM payment_lines GROUP BY event_id
    UNION ALL SELECT 'delivery', delivery_id, order_sum FROM accepted_deliveries
) USING (kind, item_key)
GROUP BY ALL
