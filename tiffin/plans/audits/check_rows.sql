-- The number of raw rows that break each rule.
-- uses: vetted_deliveries
WITH counts AS (
    SELECT 'bonus_ranks' AS source, MAP {
        'name null': count(*) - count(name),
        'bonus_percent null': count(*) - count(bonus_percent),
        'min_payment_threshold null': count(*) - count(min_payment_threshold),
        'bonus_percent range': count(*) FILTER (bonus_percent < 0),
        'min_payment_threshold range': count(*) FILTER (min_payment_threshold < 0)} AS found
    FROM bonus_ranks
    UNION ALL SELECT 'user_docs', MAP {
        'name null': count(*) - count(name), 'login null': count(*) - count(login)}
    FROM user_docs
    UNION ALL SELECT 'restaurant_docs', MAP {'name null': count(*) - count(name)}
    FROM restaurant_docs
    UNION ALL SELECT 'menu', MAP {
        '_id null': count(*) - count(entry._id),
        'name null': count(*) - count(entry.name),
        'price null': count(*) - count(entry.price),
        'price range': count(*) FILTER (entry.price < 0)}
    FROM (SELECT unnest(menu) AS entry FROM restaurant_docs)
    UNION ALL SELECT 'order_docs', MAP {
        'order_date null': count(*) - count(order_date),
        'final_status null': count(*) - count(final_status),
        'restaurant null': count(*) - count(restaurant.id),
        'order_user null': count(*) - count(order_user.id),
        'order_date range': count(*) FILTER (year(order_date) NOT BETWEEN 2022 AND 2499)}
    FROM order_docs
    UNION ALL SELECT 'delivery_feed', MAP {
        'delivery_id null': count(*) - count(delivery_id),
        'order_id null': count(*) - count(order_id),
        'courier_id null': count(*) - count(courier_id),
        'address null': count(*) - count(address),
        'delivery_ts null': count(*) - count(delivery_ts),
        'rate null': count(*) - count(rate),
        'tip_sum null': count(*) - count(tip_sum),
        'order_sum null': count(*) - count(order_sum),
        'rate range': count(*) FILTER (rate NOT BETWEEN 0 AND 5),
        'tip_sum range': count(*) FILTER (tip_sum < 0),
        'order_sum range': count(*) FILTER (order_sum < 0),
        'delivery_ts format': count(delivery_ts) - count(delivered_at)}
    FROM vetted_deliveries
)
SELECT source, split_part(rule.key, ' ', 1) AS field, split_part(rule.key, ' ', 2) AS test,
       rule.value AS violations
FROM (SELECT source, unnest(map_entries(found)) AS rule FROM counts)
