-- The records that the model sets aside, each under the first rule that it breaks.
-- uses: vetted_payments, vetted_deliveries, courier_elements
WITH restaurants AS (
    FROM restaurant_docs WHERE update_ts > TIMESTAMP '2022-01-01'
), reasons AS (
    SELECT 'users' AS input,
           CASE WHEN name IS NULL THEN 'name_null'
                WHEN login IS NULL THEN 'login_null' END AS reason
    FROM user_docs WHERE update_ts > TIMESTAMP '2022-01-01'
    UNION ALL SELECT 'restaurants', if(name IS NULL, 'name_null', NULL) FROM restaurants
    UNION ALL SELECT 'menu_entries',
           CASE WHEN entry._id IS NULL THEN '_id_null'
                WHEN entry.name IS NULL THEN 'name_null'
                WHEN entry.price IS NULL THEN 'price_null'
                WHEN entry.price < 0 THEN 'price_range' END
    FROM (SELECT unnest(menu) AS entry FROM restaurants)
    UNION ALL SELECT 'orders',
           CASE WHEN order_date IS NULL THEN 'order_date_null'
                WHEN restaurant.id IS NULL THEN 'restaurant_null'
                WHEN order_user.id IS NULL THEN 'order_user_null'
                WHEN year(order_date) NOT BETWEEN 2022 AND 2499 THEN 'order_date_range' END
    FROM order_docs
    WHERE update_ts > TIMESTAMP '2022-01-01' AND final_status IN ('CLOSED', 'CANCELLED')
    UNION ALL SELECT 'couriers',
           CASE WHEN courier_id IS NULL THEN 'courier_key_null'
                WHEN courier_name IS NULL THEN 'courier_name_null' END
    FROM courier_elements
    UNION ALL SELECT 'deliveries',
           CASE WHEN delivery_id IS NULL THEN 'delivery_id_null'
                WHEN order_id IS NULL THEN 'order_id_null'
                WHEN courier_id IS NULL THEN 'courier_id_null'
                WHEN address IS NULL THEN 'address_null'
                WHEN delivery_ts IS NULL THEN 'delivery_ts_null'
                WHEN rate IS NULL THEN 'rate_null'
                WHEN tip_sum IS NULL THEN 'tip_sum_null'
                WHEN order_sum IS NULL THEN 'order_sum_null'
                WHEN delivered_at IS NULL THEN 'delivery_ts_format'
                WHEN rate NOT BETWEEN 0 AND 5 THEN 'rate_range'
                WHEN tip_sum < 0 THEN 'tip_sum_range'
                WHEN order_sum < 0 THEN 'order_sum_range' END
    FROM vetted_deliveries
    UNION ALL SELECT 'payments', reason FROM vetted_payments
)
SELECT input, reason, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY input) AS share
FROM reasons
GROUP BY input, reason
QUALIFY reason IS NOT NULL
