-- The pages read in the pulls that did not fail, the closing empty one included.
WITH answers AS (
    SELECT page_id, pulled_at, page_offset,
           CASE WHEN json_valid(body) THEN body ELSE 'null' END AS doc
    FROM courier_pages
    QUALIFY row_number() OVER (PARTITION BY pulled_at, page_offset ORDER BY page_id DESC) = 1
), pages_read AS (
    FROM answers AS page
    WHERE NOT EXISTS (
        FROM answers AS earlier
        WHERE earlier.pulled_at = page.pulled_at AND earlier.page_offset < page.page_offset
          AND json_type(earlier.doc) = 'ARRAY' AND json_array_length(earlier.doc) = 0)
)
FROM pages_read
QUALIFY bool_and(json_type(doc) = 'ARRAY') OVER (PARTITION BY pulled_at)
