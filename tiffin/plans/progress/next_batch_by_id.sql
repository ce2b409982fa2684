-- The next ids of each relational source.
-- uses: relational_ids, saved_cursors
SELECT workflow_key, id
FROM (SELECT DISTINCT * FROM relational_ids) LEFT JOIN saved_cursors USING (workflow_key)
WHERE id > coalesce(last_loaded_id, -1)
QUALIFY row_number() OVER (PARTITION BY workflow_key ORDER BY id) <= batch_limit
