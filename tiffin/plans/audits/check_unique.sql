-- The keys that occur more than once in a feed.
WITH keyed AS (
    SELECT 'bonus_outbox' AS source, id::VARCHAR AS key_value, event_ts AS key_ts,
           json_array(event_type, event_value) AS content
    FROM bonus_outbox
    UNION ALL SELECT 'user_docs', _id, update_ts, json_array(name, login) FROM user_docs
    UNION ALL SELECT 'restaurant_docs', _id, update_ts, json_array(name, menu) FROM restaurant_docs
    UNION ALL
    SELECT 'order_docs', _id, update_ts,
           json_array(order_date, final_status, restaurant, order_user)
    FROM order_docs
    UNION ALL
    SELECT 'delivery_feed', delivery_id, pulled_at,
           json_array(order_id, courier_id, address, delivery_ts, rate, tip_sum, order_sum)
    FROM delivery_feed
)
SELECT source, key_value, key_ts, count(*) AS copies, count(DISTINCT content) AS variants
FROM keyed
WHERE key_value IS NOT NULL AND key_ts IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
