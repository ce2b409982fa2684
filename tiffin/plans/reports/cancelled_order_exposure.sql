-- The cancelled orders that have sales or deliveries.
-- uses: dm_orders, fct_product_sales, fct_deliveries
WITH latest AS (
    SELECT _id AS order_key, last(final_status ORDER BY update_ts, read_id) AS status_now
    FROM order_docs WHERE update_ts IS NOT NULL GROUP BY _id
), sold AS (
    SELECT order_key, sum(total_sum) AS sales, sum(0.75 * total_sum - bonus_payment) AS reward
    FROM fct_product_sales GROUP BY order_key
), delivered AS (
    SELECT order_key, count(*) AS trips FROM fct_deliveries GROUP BY order_key
)
SELECT order_key, restaurant_key, order_status = 'CLOSED' AS cancelled_later,
       coalesce(sales, 0)::DECIMAL(19, 5) AS sales_sum,
       coalesce(reward, 0)::DECIMAL(19, 5) AS restaurant_reward, coalesce(trips, 0) AS deliveries
FROM dm_orders
JOIN latest USING (order_key)
LEFT JOIN sold USING (order_key)
LEFT JOIN delivered USING (order_key)
WHERE 'CANCELLED' IN (order_status, status_now) AND (sales IS NOT NULL OR trips IS NOT NULL)
