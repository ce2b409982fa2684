-- Every element of the complete pulls of the courier list.
-- uses: complete_pull_pages
SELECT page_id, pulled_at, page_offset, record_no::INTEGER AS record_no, element,
       if(json_type(element, '$._id') = 'VARCHAR', element ->> '$._id', NULL) AS courier_id,
       if(json_type(element, '$.name') = 'VARCHAR', element ->> '$.name', NULL) AS courier_name
FROM (
    SELECT *, unnest(json_extract(doc, '$[*]')) AS element,
           unnest(range(json_array_length(doc)::BIGINT)) AS record_no
    FROM complete_pull_pages
)
