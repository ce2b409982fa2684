-- The verdict on every pull, and the deliveries that it is the first accepted one to hold.
-- uses: vetted_deliveries
WITH verdicts AS (
    SELECT pulled_at, count(*) AS records, count(*) FILTER (NOT good) AS bad_records,
           bool_and(good) AS accepted
    FROM vetted_deliveries
    GROUP BY pulled_at
), admitted AS (
    SELECT delivery_id, min(pulled_at) AS pulled_at
    FROM delivery_feed JOIN verdicts USING (pulled_at)
    WHERE accepted
    GROUP BY delivery_id
)
SELECT pulled_at, records, bad_records, accepted, count(delivery_id) AS inserted
FROM verdicts LEFT JOIN admitted USING (pulled_at)
GROUP BY ALL
