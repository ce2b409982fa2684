-- The next versions of each document feed, ties included.
-- uses: document_versions, saved_cursors
SELECT source AS workflow_key, read_id, object_id, update_ts
FROM document_versions LEFT JOIN saved_cursors ON saved_cursors.workflow_key = source
WHERE update_ts > coalesce(last_loaded_ts, TIMESTAMP '2022-01-01')
QUALIFY rank() OVER (PARTITION BY source ORDER BY update_ts)
    <= if(source = 'user_docs', 1000, 10000)
