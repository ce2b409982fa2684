-- The records of the complete pulls of the courier list.
-- uses: courier_elements
SELECT pulled_at, page_offset, record_no, courier_id, courier_name FROM courier_elements
