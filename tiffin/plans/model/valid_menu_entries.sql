-- The valid entries of every version of every menu.
SELECT restaurant_key, update_ts, read_id, position, entry._id AS product_id,
       entry.name AS product_name, entry.price AS product_price
FROM (
    SELECT _id AS restaurant_key, update_ts, read_id, unnest(menu) AS entry,
           unnest(range(len(menu))) AS position
    FROM restaurant_docs
    WHERE update_ts > TIMESTAMP '2022-01-01'
)
WHERE entry._id IS NOT NULL AND entry.name IS NOT NULL AND entry.price >= 0
