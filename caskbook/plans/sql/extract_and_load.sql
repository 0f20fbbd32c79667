WITH run(since_date, until_date, run_at) AS (
    SELECT coalesce({{mark}} + 1, DATE '2012-01-01'), DATE '2019-12-31', TIMESTAMP '2020-01-01 06:00:00'
),
stored AS (FROM invoice_facts),
raw AS (SELECT row_number() OVER (ORDER BY TRY_CAST(date[:10] AS DATE), record_id) AS arrival, * FROM source_records),
{{typed}},
{{window_load}}
SELECT {{fact_columns}}, _loaded_at FROM merged
