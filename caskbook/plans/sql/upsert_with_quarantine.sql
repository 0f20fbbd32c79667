WITH {{typed_records}},
stored AS (FROM invoice_facts),
batch AS (SELECT *, TIMESTAMP '2020-03-01 06:00:00' AS _loaded_at FROM typed WHERE is_valid),
{{merged}}
SELECT {{fact_columns}}, _loaded_at, merge_action FROM merged
