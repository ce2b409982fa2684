-- The snapshots held after a run as of 1 March 2024, and after a run over all pulls.
-- uses: complete_pull_pages, courier_elements
WITH pulls AS (
    SELECT 'stg_couriers' AS job, pulled_at FROM complete_pull_pages
    UNION SELECT 'stg_deliveries', pulled_at FROM delivery_feed
), records AS (
    SELECT 'stg_couriers' AS job, pulled_at, courier_id AS object_id FROM courier_elements
    UNION ALL SELECT 'stg_deliveries', pulled_at, delivery_id FROM delivery_feed
), held AS (
    SELECT run_no, job,
           max(pulled_at) FILTER (run_no = 2 OR pulled_at < TIMESTAMP '2024-03-01') AS snapshot_at
    FROM (VALUES (1, 'stg_couriers'), (1, 'stg_deliveries'),
                 (2, 'stg_couriers'), (2, 'stg_deliveries')) AS runs (run_no, job)
    LEFT JOIN pulls USING (job)
    GROUP BY run_no, job
)
SELECT run_no, held.job, snapshot_at, count(pulled_at) AS records_fetched,
       count(DISTINCT object_id) AS staged_rows
FROM held LEFT JOIN records ON records.job = held.job AND pulled_at = snapshot_at
GROUP BY ALL
