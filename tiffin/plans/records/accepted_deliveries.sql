-- Each delivery from the earliest pull whose last record of it is valid.
-- uses: vetted_deliveries
FROM (
    FROM vetted_deliveries
    QUALIFY row_number() OVER (PARTITION BY pulled_at, delivery_id ORDER BY record_id DESC) = 1
)
WHERE good
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY pulled_at) = 1
