-- The reward with and without unrated deliveries in the mean rating.
-- uses: priced_deliveries, pay_tiers
WITH counted AS (
    SELECT courier_key, month_start, rate, rates, total_sum, order_pay, tip_pay,
           greatest(count(nullif(rate, 0)) OVER (PARTITION BY courier_key, month_start), 1) AS rated
    FROM priced_deliveries
)
SELECT courier_key AS courier_id, month_start, count(*) FILTER (rate = 0) AS unrated,
       sum(order_pay + tip_pay)::DECIMAL(19, 5) AS reward,
       sum(greatest(share * total_sum, least_pay) + tip_pay)::DECIMAL(19, 5) AS reward_if_ignored,
       (reward_if_ignored - reward)::DECIMAL(19, 5) AS shortfall
FROM counted JOIN pay_tiers ON rates >= rated_from * rated AND rates < rated_below * rated
GROUP BY courier_key, month_start
HAVING unrated > 0
