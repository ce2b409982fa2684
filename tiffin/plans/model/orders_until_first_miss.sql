-- Where each order stands relative to the first one without a parent.
-- uses: final_orders, dm_orders
SELECT order_key,
       CASE WHEN misses = 0 THEN 'loaded'
            WHEN misses = 1 AND NOT parents_known THEN 'blocker'
            ELSE 'held' END AS state,
       parents_known
FROM (
    SELECT order_key, id IS NOT NULL AS parents_known,
           count(*) FILTER (id IS NULL) OVER (ORDER BY update_ts, read_id) AS misses
    FROM final_orders LEFT JOIN dm_orders USING (order_key)
)
