-- The orders written to staging from 1 March 2024 on.
SELECT _id AS object_id, update_ts, final_status,
       if(min(update_ts) OVER (PARTITION BY _id) < TIMESTAMP '2024-03-01', 'update', 'insert')
           AS change
FROM order_docs
WHERE update_ts > TIMESTAMP '2022-01-01'
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, read_id DESC) = 1
    AND update_ts >= TIMESTAMP '2024-03-01'
