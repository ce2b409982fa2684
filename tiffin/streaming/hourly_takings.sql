-- Payments and their amounts per hour.
-- uses: payment_lines
SELECT date_trunc('hour', event_ts) AS hour_start, count(DISTINCT event_id) AS payments,
       sum(product_cost)::DECIMAL(24, 2) AS takings,
       sum(bonus_payment)::DECIMAL(24, 2) AS bonus_used,
       sum(bonus_grant)::DECIMAL(24, 2) AS bonus_granted
FROM payment_lines
GROUP BY ALL
