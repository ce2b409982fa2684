-- The size and faults of every pull of deliveries.
-- uses: vetted_deliveries
SELECT pulled_at, count(*) AS records, count(*) FILTER (NOT good) AS bad_records,
       count(*) FILTER (delivered_at >= pulled_at OR delivered_at < pulled_at - INTERVAL 7 DAYS)
           AS outside_window
FROM vetted_deliveries
GROUP BY pulled_at
