-- Each restaurant's first named version.
SELECT read_id AS id, _id AS restaurant_id, name AS restaurant_name,
       date_trunc('second', update_ts) AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM restaurant_docs
WHERE update_ts > TIMESTAMP '2022-01-01' AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts, read_id) = 1
