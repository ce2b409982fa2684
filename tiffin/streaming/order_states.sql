-- Every finished order, and when it, its user and its restaurant had all arrived.
-- uses: final_orders
WITH users AS (
    SELECT _id AS user_key, min(update_ts) AS user_ts
    FROM user_docs
    WHERE update_ts > TIMESTAMP '2022-01-01' AND name IS NOT NULL AND login IS NOT NULL
    GROUP BY _id
), restaurants AS (
    SELECT _id AS restaurant_key, min(update_ts) AS restaurant_ts
    FROM restaurant_docs
    WHERE update_ts > TIMESTAMP '2022-01-01' AND name IS NOT NULL
    GROUP BY _id
)
SELECT order_key, user_key, restaurant_key,
       if(user_ts IS NULL OR restaurant_ts IS NULL, 'pending', 'loaded') AS state,
       if(state = 'loaded', greatest(update_ts, user_ts, restaurant_ts), NULL) AS ready_ts
FROM final_orders LEFT JOIN users USING (user_key) LEFT JOIN restaurants USING (restaurant_key)
