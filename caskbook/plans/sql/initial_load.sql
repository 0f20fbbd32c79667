WITH run(since_date, until_date, run_at) AS (
    SELECT DATE '2012-01-01', DATE '2019-12-31', TIMESTAMP '2020-01-01 06:00:00'
),
stored AS (FROM invoice_facts LIMIT 0),
{{typed_records}},
{{window_load}}
SELECT {{fact_columns}}, _loaded_at FROM merged
