-- The latest version of every order.
SELECT _id AS object_id, update_ts, final_status, order_date, restaurant.id AS restaurant_id,
       order_user.id AS user_id
FROM order_docs
WHERE update_ts > TIMESTAMP '2022-01-01'
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, read_id DESC) = 1
