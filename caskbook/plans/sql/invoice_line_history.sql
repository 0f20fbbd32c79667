WITH {{states}},
versions AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY invoice_item_number ORDER BY record_id NULLS FIRST)
)
SELECT invoice_item_number, row_number() OVER line::INT AS version_no, record_id, {{amendable_columns}},
       landed_at AS valid_from, lead(landed_at) OVER line AS valid_to, lead(1) OVER line IS NULL AS is_current
FROM versions
WINDOW line AS (PARTITION BY invoice_item_number ORDER BY record_id NULLS FIRST)
