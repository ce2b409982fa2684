-- Each restaurant's menus in order, as last read, with the time of the next.
SELECT _id AS restaurant_key, update_ts, max(read_id) AS read_id,
       row_number() OVER history AS version_no, lead(update_ts) OVER history AS next_ts
FROM restaurant_docs
WHERE update_ts > TIMESTAMP '2022-01-01'
GROUP BY _id, update_ts
WINDOW history AS (PARTITION BY _id ORDER BY update_ts)
