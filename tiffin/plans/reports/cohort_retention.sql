-- The share of each cohort that orders in each later month.
-- uses: final_orders
WITH closed AS (
    SELECT user_key, order_ts,
           date_trunc('month', min(order_ts) OVER (PARTITION BY user_key))::DATE AS cohort_month
    FROM final_orders
    WHERE order_status = 'CLOSED'
), sizes AS (
    SELECT cohort_month, count(DISTINCT user_key) AS size FROM closed GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, order_ts)::INTEGER AS months_since,
       count(DISTINCT user_key) AS active_users, count(*) AS orders,
       count(DISTINCT user_key) / min(size) AS retention
FROM closed JOIN sizes USING (cohort_month)
GROUP BY 1, 2
