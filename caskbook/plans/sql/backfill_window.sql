WITH run(since_date, until_date, run_at) AS (
    SELECT DATE '2019-02-01', DATE '2019-02-28', TIMESTAMP '2020-03-01 06:00:00'
),
stored AS (FROM invoice_facts),
{{typed_records}},
{{window_load}}
SELECT {{fact_columns}}, _loaded_at, mark_after FROM merged, outcome
