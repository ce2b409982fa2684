-- Each courier under the name of the earliest pull whose last word on them has one.
-- uses: courier_elements
SELECT page_id * 65536 + record_no AS id, courier_id, courier_name
FROM (
    FROM courier_elements
    WHERE courier_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pulled_at, courier_id
                               ORDER BY page_offset DESC, record_no DESC) = 1
)
WHERE courier_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY pulled_at) = 1
