-- Each delivery's last time and address, with the rest of its first record.
SELECT delivery_id,
       last(delivery_ts ORDER BY pulled_at, record_id) AS delivery_ts,
       last(address ORDER BY pulled_at, record_id) AS address,
       first(order_id ORDER BY pulled_at, record_id) AS order_id,
       first(courier_id ORDER BY pulled_at, record_id) AS courier_id,
       first(rate ORDER BY pulled_at, record_id) AS rate,
       first(tip_sum ORDER BY pulled_at, record_id) AS tip_sum
FROM delivery_feed
WHERE delivery_id IS NOT NULL
GROUP BY delivery_id
