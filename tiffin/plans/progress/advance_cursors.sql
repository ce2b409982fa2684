-- The cursors once every source has been read to its end.
-- uses: relational_ids, document_versions, saved_cursors
WITH batches AS (
    SELECT workflow_key, max(id) AS new_id, count(*) AS new_rows
    FROM relational_ids LEFT JOIN saved_cursors USING (workflow_key)
    WHERE id > coalesce(last_loaded_id, -1)
    GROUP BY workflow_key
    UNION ALL BY NAME
    SELECT source AS workflow_key, max(update_ts) AS new_ts, count(*) AS new_rows
    FROM document_versions LEFT JOIN saved_cursors ON saved_cursors.workflow_key = source
    WHERE update_ts > coalesce(last_loaded_ts, TIMESTAMP '2022-01-01')
    GROUP BY source
)
SELECT workflow_key, coalesce(new_id, last_loaded_id) AS last_loaded_id,
       coalesce(new_ts, last_loaded_ts) AS last_loaded_ts, coalesce(new_rows, 0) AS rows_read
FROM saved_cursors FULL JOIN batches USING (workflow_key)
