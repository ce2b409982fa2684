-- The outcome of staging the relational feeds.
-- uses: stg_ranks, stg_bonus_users, stg_events
SELECT job, staged_rows, ids - staged_rows AS rejected_rows, coalesce(last_id, -1) AS last_loaded_id
FROM (
    SELECT 'stg_ranks' AS job, (SELECT count(*) FROM stg_ranks) AS staged_rows,
           count(DISTINCT id) AS ids, max(id) AS last_id
    FROM bonus_ranks WHERE id > -1
    UNION ALL
    SELECT 'stg_bonus_users', (SELECT count(*) FROM stg_bonus_users), count(DISTINCT id), max(id)
    FROM bonus_users WHERE id > -1
    UNION ALL
    SELECT 'stg_events', (SELECT count(*) FROM stg_events), count(DISTINCT id), max(id)
    FROM bonus_outbox WHERE id > -1
)
