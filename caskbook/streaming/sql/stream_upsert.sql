WITH {{typed_records}},
stored AS (FROM invoice_facts),
batch AS (FROM typed WHERE is_valid),
{{merged}}
SELECT {{fact_columns}}, last_arrival AS last_record_id FROM merged
