-- The outcome of staging the document feeds.
-- uses: document_versions
SELECT job, count(read_id) AS documents_read, count(DISTINCT object_id) AS staged_rows,
       coalesce(max(update_ts), TIMESTAMP '2022-01-01') AS last_loaded_ts
FROM (VALUES ('stg_restaurants', 'restaurant_docs'), ('stg_users', 'user_docs'),
             ('stg_orders', 'order_docs')) AS jobs (job, feed)
LEFT JOIN document_versions ON source = feed AND update_ts > TIMESTAMP '2022-01-01'
GROUP BY job
