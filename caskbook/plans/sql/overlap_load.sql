WITH run(since_date, until_date, run_at) AS (
    SELECT greatest({{mark}} - 6, DATE '2012-01-01'), DATE '2019-12-31', TIMESTAMP '2020-01-01 06:00:00'
),
stored AS (FROM invoice_facts),
{{typed_records}},
{{window_load}}
SELECT {{fact_columns}},
       CASE WHEN merge_action = 'inserted' THEN 'inserted'
            WHEN struct_pack({{amendable_columns}}) IS DISTINCT FROM stored_values THEN 'changed'
            ELSE 'same' END AS change_type
FROM merged
LEFT JOIN (SELECT invoice_item_number, struct_pack({{amendable_columns}}) AS stored_values FROM stored)
    USING (invoice_item_number)
WHERE merge_action != 'untouched'
