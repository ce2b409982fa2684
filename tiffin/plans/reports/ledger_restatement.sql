-- The reward with and without the deliveries reported after their month.
-- uses: priced_deliveries, accepted_deliveries, pay_tiers
WITH marked AS (
    SELECT courier_key, month_start, priced.rate, total_sum, order_pay, tip_pay,
           date_trunc('month', pulled_at) > month_start AS late
    FROM priced_deliveries AS priced JOIN accepted_deliveries ON delivery_id = delivery_key
), counted AS (
    SELECT *, sum(rate) FILTER (NOT late) OVER courier_month AS rates,
           count(*) FILTER (NOT late) OVER courier_month AS timely
    FROM marked
    WINDOW courier_month AS (PARTITION BY courier_key, month_start)
)
SELECT courier_key AS courier_id, month_start, count(*) FILTER (late) AS late_deliveries,
       sum(if(late, 0, greatest(share * total_sum, least_pay) + tip_pay))::DECIMAL(19, 5)
           AS closed_reward,
       sum(order_pay + tip_pay)::DECIMAL(19, 5) AS final_reward,
       (final_reward - closed_reward)::DECIMAL(19, 5) AS adjustment
FROM counted LEFT JOIN pay_tiers ON rates >= rated_from * timely AND rates < rated_below * timely
GROUP BY courier_key, month_start
HAVING late_deliveries > 0
