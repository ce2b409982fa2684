-- Every payment event with its typed lines, and the reason if it is invalid.
WITH events AS (
    SELECT DISTINCT id, event_ts, event_value,
           CASE WHEN json_valid(event_value) THEN event_value ELSE 'null' END AS doc
    FROM bonus_outbox
    WHERE id > -1 AND event_type = 'bonus_transaction'
), typed AS (
    SELECT id AS event_id, event_ts, event_value, json_type(doc) = 'OBJECT' AS is_object,
           if(json_type(doc, '$.user_id') LIKE '%BIGINT',
              try_cast(doc ->> '$.user_id' AS BIGINT), NULL) AS user_id,
           if(json_type(doc, '$.order_id') = 'VARCHAR', doc ->> '$.order_id', NULL) AS order_id,
           if(regexp_full_match(doc ->> '$.order_date',
                                '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              AND (doc ->> '$.order_date') >= '0001',
              try_cast(doc ->> '$.order_date' AS TIMESTAMP), NULL) AS order_date,
           json_type(doc, '$.product_payments') = 'ARRAY' AS has_list,
           -- A number is cast from its JSON text, in which a string would still have its quotes.
           list_transform(json_extract(doc, '$.product_payments[*]'), lambda line: {
               product_id: if(json_type(line, '$.product_id') = 'VARCHAR'
                              AND json_type(line, '$.product_name') = 'VARCHAR',
                              line ->> '$.product_id', NULL),
               quantity: if(json_type(line, '$.quantity') LIKE '%BIGINT',
                            try_cast(line ->> '$.quantity' AS INTEGER), NULL),
               amounts: list_transform(
                   json_extract(line, ['$.price', '$.product_cost', '$.bonus_payment',
                                       '$.bonus_grant']),
                   lambda amount: try_cast(concat(amount) AS DECIMAL(14, 2)))
           }) AS lines
    FROM events
)
SELECT *,
       CASE WHEN NOT is_object THEN 'not_object'
            WHEN user_id IS NULL OR order_id IS NULL OR order_date IS NULL OR has_list IS NOT TRUE
                 OR len(list_filter(lines, lambda line: line.product_id IS NULL
                        OR line.quantity IS NULL OR list_count(line.amounts) < 4)) > 0
                 THEN 'malformed'
            WHEN len(list_filter(lines, lambda line: line.quantity < 0
                     OR list_min(line.amounts) < 0)) > 0 THEN 'negative'
       END AS reason
FROM typed
