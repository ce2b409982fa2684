-- Consecutive numbers for the order versions, oldest first.
SELECT read_id, _id AS object_id,
       3000000000 + row_number() OVER (ORDER BY update_ts NULLS LAST, read_id) AS seq
FROM order_docs
