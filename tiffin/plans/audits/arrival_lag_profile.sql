-- Payments and deliveries by the days until they became known.
-- uses: payment_lines, accepted_deliveries
SELECT *,
       sum(items) OVER (PARTITION BY kind ORDER BY lag_days) / sum(items) OVER (PARTITION BY kind)
           AS known_share
FROM (
    SELECT 'payment' AS kind, (event_ts::DATE - order_date::DATE)::INTEGER AS lag_days,
           count(DISTINCT event_id) AS items, sum(product_cost)::DECIMAL(24, 2) AS amount
    FROM payment_lines GROUP BY ALL
    UNION ALL
    SELECT 'delivery', (pulled_at::DATE - delivered_at::DATE)::INTEGER, count(*),
           sum(order_sum)::DECIMAL(24, 2)
    FROM accepted_deliveries GROUP BY ALL
)
