-- The seconds at which finished orders were placed.
-- uses: final_orders
SELECT first(read_id ORDER BY update_ts, read_id) AS id, order_ts AS ts,
       year(order_ts)::INTEGER AS year, month(order_ts)::INTEGER AS month,
       day(order_ts)::INTEGER AS day, strftime(order_ts, '%H:%M:%S') AS time,
       order_ts::DATE AS date
FROM final_orders
GROUP BY order_ts
