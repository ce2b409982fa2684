-- The runs of equal status in every order's versions, with the time spent in each.
WITH versions AS (
    SELECT _id AS order_key, final_status AS status, update_ts, read_id,
           lag(final_status) OVER (PARTITION BY _id ORDER BY update_ts, read_id) AS previous,
           max(update_ts) OVER () AS newest
    FROM order_docs
    WHERE update_ts > TIMESTAMP '2022-01-01'
      AND final_status IN ('OPEN', 'COOKING', 'DELIVERING', 'CLOSED', 'CANCELLED')
), runs AS (
    SELECT order_key, (row_number() OVER in_order)::INTEGER AS step_no, status, newest,
           update_ts AS entered_ts, lead(update_ts) OVER in_order AS left_ts,
           lead(status) OVER in_order AS next_status,
           next_status IS NULL AND status NOT IN ('CLOSED', 'CANCELLED') AS unfinished
    FROM versions
    WHERE status IS DISTINCT FROM previous
    WINDOW in_order AS (PARTITION BY order_key ORDER BY update_ts, read_id)
)
SELECT order_key, step_no, status, entered_ts, left_ts, next_status,
       (epoch_us(if(unfinished, newest, left_ts)) - epoch_us(entered_ts)) // 1000000 AS seconds,
       unfinished
FROM runs
