-- `typed` for the table source_records.
raw AS (SELECT record_id AS arrival, * FROM source_records),
{{typed}}
