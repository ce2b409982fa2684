-- Sales by restaurant and month at all four levels.
-- uses: fct_product_sales, dm_orders
SELECT ['restaurant_month', 'restaurant', 'month', 'total'][grouping(restaurant_key, period) + 1]
           AS level,
       coalesce(restaurant_key, 'ALL') AS restaurant_id, coalesce(period, 'ALL') AS month,
       count(DISTINCT order_key) AS orders_count, count(DISTINCT user_key) AS users_count,
       sum(amount)::DECIMAL(19, 5) AS total_sum,
       sum(0.75 * amount - bonus_payment)::DECIMAL(19, 5) AS reward_sum
FROM (
    SELECT *, total_sum AS amount, strftime(order_ts, '%Y-%m') AS period
    FROM fct_product_sales JOIN dm_orders USING (order_key)
)
GROUP BY CUBE (restaurant_key, period)
HAVING count(*) > 0
