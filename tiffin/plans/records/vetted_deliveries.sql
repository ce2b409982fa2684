-- Every delivery record with its parsed time, and whether it is valid.
SELECT *,
       coalesce(delivery_id IS NOT NULL AND order_id IS NOT NULL AND courier_id IS NOT NULL
                AND address IS NOT NULL AND delivered_at IS NOT NULL AND rate BETWEEN 0 AND 5
                AND tip_sum >= 0 AND order_sum >= 0, false) AS good
FROM (
    SELECT *,
           if(regexp_full_match(delivery_ts,
                                '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
              AND delivery_ts >= '0001',
              try_cast(delivery_ts AS TIMESTAMP), NULL) AS delivered_at
    FROM delivery_feed
)
