-- Each finished order, from its first valid version with a final status.
SELECT _id AS order_key, final_status AS order_status, order_user.id AS user_key,
       restaurant.id AS restaurant_key, date_trunc('second', order_date) AS order_ts,
       update_ts, read_id
FROM order_docs
WHERE update_ts > TIMESTAMP '2022-01-01'
  AND final_status IN ('CLOSED', 'CANCELLED')
  AND restaurant.id IS NOT NULL AND order_user.id IS NOT NULL
  AND year(order_date) BETWEEN 2022 AND 2499
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts, read_id) = 1
