-- The reward by each delivery's first and by its latest valid record.
-- uses: priced_deliveries, vetted_deliveries, pay_tiers
WITH latest AS (
    SELECT delivery_id AS delivery_key, rate AS new_rate, tip_sum AS new_tip, order_sum AS new_sum
    FROM (
        FROM vetted_deliveries
        QUALIFY row_number() OVER (PARTITION BY pulled_at, delivery_id ORDER BY record_id DESC) = 1
    )
    WHERE good
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY pulled_at DESC) = 1
), counted AS (
    SELECT * EXCLUDE (tier, rated_from, rated_below, share, least_pay),
           sum(new_rate) OVER (PARTITION BY courier_key, month_start) AS new_rates
    FROM priced_deliveries JOIN latest USING (delivery_key)
)
SELECT courier_key AS courier_id, month_start,
       count(*) FILTER (rate <> new_rate OR tip_sum <> new_tip OR total_sum <> new_sum)
           AS corrected_deliveries,
       sum(order_pay + tip_pay)::DECIMAL(19, 5) AS reward,
       sum(greatest(share * new_sum, least_pay) + 0.95 * new_tip)::DECIMAL(19, 5)
           AS corrected_reward,
       (corrected_reward - reward)::DECIMAL(19, 5) AS difference
FROM counted
JOIN pay_tiers ON new_rates >= rated_from * deliveries AND new_rates < rated_below * deliveries
GROUP BY courier_key, month_start
HAVING corrected_deliveries > 0
