-- Orders with their payments and deliveries, and the first mismatch.
-- uses: final_orders, payment_lines, accepted_deliveries
WITH paid AS (
    SELECT order_id AS order_key, count(DISTINCT event_id) AS events, sum(product_cost) AS cost
    FROM payment_lines GROUP BY order_id
), delivered AS (
    SELECT order_id AS order_key, count(*) AS trips, sum(order_sum) AS carried
    FROM accepted_deliveries GROUP BY order_id
)
SELECT order_key, order_status, coalesce(events, 0) AS payments,
       coalesce(cost, 0)::DECIMAL(24, 2) AS paid_sum, coalesce(trips, 0) AS deliveries,
       coalesce(carried, 0)::DECIMAL(24, 2) AS delivered_sum,
       CASE WHEN order_status IS NULL THEN 'no_order'
            WHEN order_status = 'CANCELLED' THEN 'cancelled'
            WHEN events IS NULL THEN 'unpaid'
            WHEN trips IS NULL THEN 'undelivered'
            WHEN events > 1 OR trips > 1 THEN 'repeated'
            WHEN cost <> carried THEN 'amount_differs'
            ELSE 'ok' END AS finding
FROM final_orders FULL JOIN paid USING (order_key) FULL JOIN delivered USING (order_key)
