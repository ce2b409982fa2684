-- Monthly totals of both reports.
-- uses: all_payouts
SELECT mart, date_trunc('month', period_start)::DATE AS month_start, count(*) AS row_count,
       sum(orders_count)::BIGINT AS orders_count,
       sum(orders_total_sum)::DECIMAL(19, 5) AS orders_total_sum,
       sum(reward_sum)::DECIMAL(19, 5) AS reward_sum
FROM all_payouts
GROUP BY ALL
