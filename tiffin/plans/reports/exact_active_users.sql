-- The exact figures that the estimate of active users approximates.
-- uses: final_orders
SELECT days.restaurant_key, order_day, orders, count(DISTINCT user_key) AS active_users
FROM (
    SELECT restaurant_key, order_ts::DATE AS order_day, count(*) AS orders
    FROM final_orders GROUP BY ALL
) AS days
JOIN final_orders AS recent
  ON recent.restaurant_key = days.restaurant_key
 AND order_ts::DATE BETWEEN order_day - 29 AND order_day
GROUP BY ALL
