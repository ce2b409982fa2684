-- The top-level fields of the event payloads, by JSON type.
WITH objects AS (
    SELECT DISTINCT id, event_ts, event_type,
           if(json_valid(event_value), event_value, 'null') AS doc
    FROM bonus_outbox
), fields AS (
    SELECT event_type, event_ts, member.key AS field,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM objects, json_each(doc) AS member
    WHERE json_type(doc) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY objects.id, member.key ORDER BY member.id DESC) = 1
)
SELECT event_type, field, json_type, count(*) AS events,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM fields
GROUP BY ALL
