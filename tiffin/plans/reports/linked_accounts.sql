-- Users with everyone they can reach through shared addresses.
-- uses: accepted_deliveries, final_orders
WITH RECURSIVE ties AS (
    SELECT DISTINCT user_key, nullif(lower(trim(address, ' ')), '') AS address
    FROM accepted_deliveries JOIN final_orders ON order_key = order_id
), reach AS (
    SELECT user_key, user_key AS reached FROM ties
    UNION
    SELECT reach.user_key, there.user_key
    FROM reach
    JOIN ties AS here ON here.user_key = reached
    JOIN ties AS there ON there.address = here.address
)
SELECT user_key, min(reached) AS group_key, count(*) AS group_size FROM reach GROUP BY user_key
