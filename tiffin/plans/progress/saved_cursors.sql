-- The saved cursors as columns; an unreadable value is null.
SELECT workflow_key,
       if(json_type(doc, '$.last_loaded_id') LIKE '%BIGINT',
          try_cast(doc ->> '$.last_loaded_id' AS BIGINT), NULL) AS last_loaded_id,
       if(regexp_full_match(doc ->> '$.last_loaded_ts',
                            '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'),
          try_cast(doc ->> '$.last_loaded_ts' AS TIMESTAMP), NULL) AS last_loaded_ts
FROM (
    SELECT workflow_key, if(json_valid(workflow_settings), workflow_settings, 'null') AS doc
    FROM load_cursors
)
