WITH {{typed_records}},
stored AS (FROM invoice_facts LIMIT 0),
batch AS (FROM typed WHERE is_valid),
{{merged}}
SELECT {{fact_columns}}, arrival AS first_record_id, last_arrival AS last_record_id, record_count FROM merged
