-- `paired`: each key's last valid record and its stored row, with the amendable values of each as a struct.
{{typed_records}},
latest AS (
    SELECT *, struct_pack({{amendable_columns}}) AS source
    FROM typed
    WHERE is_valid
    QUALIFY record_id = max(record_id) OVER (PARTITION BY invoice_item_number)
),
paired AS (
    SELECT invoice_item_number, record_id, source, stored
    FROM latest
    FULL JOIN (SELECT invoice_item_number, struct_pack({{amendable_columns}}) AS stored FROM invoice_facts)
        USING (invoice_item_number)
)
