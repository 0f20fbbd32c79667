WITH run(since_date, until_date, run_at) AS (
    SELECT coalesce({{mark}} + 1, DATE '2012-01-01'), DATE '2020-02-29', TIMESTAMP '2020-03-01 06:00:00'
),
stored AS (FROM invoice_facts),
{{typed_records}},
{{window_load}}
SELECT status, since_date, until_date,
       (SELECT count(*) FROM taken) AS window_records,
       (SELECT count(*) FROM taken WHERE coalesce(invoice_item_number, '') = '') AS missing_key_records,
       (SELECT count(*) FROM taken WHERE NOT is_valid) AS invalid_records,
       (SELECT count(*) FROM batch) AS records_loaded,
       mark_after,
       (SELECT count(*) FROM merged) AS fact_rows,
       (SELECT sum(sale_dollars) FROM merged) AS total_sale_dollars
FROM outcome
