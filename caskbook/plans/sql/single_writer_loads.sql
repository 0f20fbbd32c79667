WITH {{typed_records}},
stored AS (FROM invoice_facts),
batch AS (FROM typed WHERE is_valid AND sale_date BETWEEN '2019-04-01' AND '2019-04-30'),
{{merged}},
runs(status, records_loaded, inserted) AS (
    SELECT 'success', (SELECT count(*) FROM batch), (SELECT count(*) FROM merged WHERE merge_action = 'inserted')
    UNION ALL
    SELECT 'refused', 0, 0
)
SELECT *
FROM runs,
     (SELECT DATE '2019-04-30' AS mark_after, count(*) AS fact_rows, sum(sale_dollars) AS total_sale_dollars
      FROM merged)
