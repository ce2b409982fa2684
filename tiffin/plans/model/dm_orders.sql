-- The finished orders whose user and restaurant are known.
-- uses: final_orders, dm_users, dm_restaurants
SELECT read_id AS id, order_key, order_status, user_key, restaurant_key, order_ts
FROM final_orders
WHERE user_key IN (SELECT user_id FROM dm_users)
  AND restaurant_key IN (SELECT restaurant_id FROM dm_restaurants)
