-- Every bounded batch of every source, taken one after another.
-- uses: relational_ids, document_versions
WITH RECURSIVE ends AS (
    SELECT source, update_ts, if(source = 'user_docs', 1000, 10000) AS batch_limit,
           (sum(count(*)) OVER (PARTITION BY source ORDER BY update_ts))::BIGINT AS rows_so_far,
           count(*) AS tied
    FROM document_versions
    WHERE update_ts > TIMESTAMP '2022-01-01'
    GROUP BY source, update_ts
), runs AS (
    SELECT DISTINCT source, 0::BIGINT AS run_no, 0::BIGINT AS rows_read, 0::BIGINT AS done,
           NULL::TIMESTAMP AS last_ts
    FROM ends
    UNION ALL
    SELECT source, run_no + 1, max(rows_so_far) - done, max(rows_so_far), max(update_ts)
    FROM runs JOIN ends USING (source)
    WHERE rows_so_far > done AND rows_so_far - tied < done + batch_limit
    GROUP BY source, run_no, done
), ranked_ids AS (
    SELECT *, row_number() OVER (PARTITION BY workflow_key ORDER BY id) - 1 AS ids_before
    FROM (SELECT DISTINCT * FROM relational_ids WHERE id > -1)
)
SELECT workflow_key, ids_before // batch_limit + 1 AS run_no, count(*) AS rows_read,
       max(id) AS last_loaded_id, NULL::TIMESTAMP AS last_loaded_ts
FROM ranked_ids
GROUP BY 1, 2
UNION ALL
SELECT source, run_no, rows_read, NULL, last_ts FROM runs WHERE run_no > 0
