-- Every delivery fact with its month, that month's tier, and its pay.
-- uses: fct_deliveries, dm_orders, pay_tiers
SELECT *, greatest(share * total_sum, least_pay) AS order_pay, 0.95 * tip_sum AS tip_pay
FROM (
    SELECT *, date_trunc('month', order_ts)::DATE AS month_start,
           sum(rate) OVER courier_month AS rates, count(*) OVER courier_month AS deliveries
    FROM fct_deliveries JOIN dm_orders USING (order_key)
    WINDOW courier_month AS (PARTITION BY courier_key, date_trunc('month', order_ts))
)
JOIN pay_tiers ON rates >= rated_from * deliveries AND rates < rated_below * deliveries
