-- `states`: the stored rows and the valid records, with their amendable values as a struct.
{{typed_records}},
states AS (
    SELECT *, struct_pack({{amendable_columns}}) AS state
    FROM (SELECT *, _loaded_at AS landed_at FROM invoice_facts UNION ALL BY NAME SELECT * FROM typed WHERE is_valid)
)
