-- The differences between each pull of deliveries and the one before.
WITH snapshots AS (
    FROM delivery_feed
    WHERE delivery_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pulled_at, delivery_id ORDER BY record_id DESC) = 1
), pulls AS (
    SELECT pulled_at, lead(pulled_at) OVER (ORDER BY pulled_at) AS next_pull
    FROM (SELECT DISTINCT pulled_at FROM delivery_feed)
), compared AS (
    SELECT coalesce(b.pulled_at, a.next_pull) AS pulled_at,
           coalesce(b.delivery_id, a.delivery_id) AS delivery_id,
           CASE WHEN a.record_id IS NULL THEN 'added'
                WHEN b.record_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           concat_ws(',',
               if(a.address IS DISTINCT FROM b.address, 'address', NULL),
               if(a.courier_id IS DISTINCT FROM b.courier_id, 'courier_id', NULL),
               if(a.delivery_ts IS DISTINCT FROM b.delivery_ts, 'delivery_ts', NULL),
               if(a.order_id IS DISTINCT FROM b.order_id, 'order_id', NULL),
               if(a.order_sum IS DISTINCT FROM b.order_sum, 'order_sum', NULL),
               if(a.rate IS DISTINCT FROM b.rate, 'rate', NULL),
               if(a.tip_sum IS DISTINCT FROM b.tip_sum, 'tip_sum', NULL)) AS differing
    FROM (FROM snapshots JOIN pulls USING (pulled_at) WHERE next_pull IS NOT NULL) AS a
    FULL JOIN snapshots AS b ON b.pulled_at = a.next_pull AND b.delivery_id = a.delivery_id
)
SELECT pulled_at, delivery_id, change, if(change = 'changed', differing, NULL) AS fields
FROM compared
WHERE change <> 'changed' OR differing <> ''
