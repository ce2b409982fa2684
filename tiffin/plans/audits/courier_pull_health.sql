-- How each pull of the courier list went.
-- uses: complete_pull_pages, courier_elements
WITH offsets AS (
    SELECT pulled_at, count(*) AS responses,
           last(json_array_length(if(json_valid(body), body, '[]')) ORDER BY page_id) AS records
    FROM courier_pages
    GROUP BY pulled_at, page_offset
), pulls AS (
    SELECT pulled_at, count(*) AS pages, (sum(responses) - count(*))::BIGINT AS retries,
           sum(records)::BIGINT AS received,
           (SELECT count(*) FROM courier_elements AS used WHERE used.pulled_at = offsets.pulled_at)
               AS records_read
    FROM offsets
    GROUP BY pulled_at
)
SELECT pulled_at,
       CASE WHEN pulled_at NOT IN (SELECT pulled_at FROM complete_pull_pages) THEN 'failed'
            WHEN received > records_read THEN 'cut_short' ELSE 'ok' END AS status,
       pages, retries, records_read, received - records_read AS records_missed
FROM pulls
