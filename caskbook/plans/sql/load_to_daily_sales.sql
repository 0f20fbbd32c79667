WITH {{typed_records}},
stored AS (FROM invoice_facts),
batch AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY run_id, record_id) AS arrival)
    FROM typed
    WHERE run_id NOT IN (SELECT run_id FROM typed WHERE NOT is_valid)
),
{{merged}}
SELECT sale_date, {{daily_totals}} FROM merged GROUP BY sale_date
