-- The versions first read after a later one.
-- uses: document_versions
SELECT source, read_id, object_id, update_ts,
       max(update_ts) OVER (PARTITION BY source ORDER BY read_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_ts
FROM document_versions
WHERE update_ts IS NOT NULL
QUALIFY update_ts < cursor_ts
    AND row_number() OVER (PARTITION BY source, object_id, update_ts ORDER BY read_id) = 1
