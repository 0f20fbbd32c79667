WITH {{typed_records}},
sizes AS (
    SELECT sale_date, count(*) AS size
    FROM (SELECT sale_date, invoice_item_number FROM invoice_facts
          UNION
          SELECT sale_date, invoice_item_number FROM typed WHERE is_valid)
    GROUP BY ALL
),
run_days AS (SELECT run_id, sale_date, count(DISTINCT invoice_item_number) AS run_keys FROM typed GROUP BY ALL),
spikes AS (
    SELECT run_id
    FROM run_days JOIN sizes ON sizes.sale_date BETWEEN run_days.sale_date - 30 AND run_days.sale_date - 1
    GROUP BY run_id, run_days.sale_date, run_keys
    HAVING run_keys * count(*) > 3 * sum(size)
),
verdicts AS (
    SELECT run_id, count(*) AS record_count,
           CASE WHEN NOT bool_and(is_valid) THEN 'invalid'
                WHEN run_id IN (FROM spikes) THEN 'volume'
                WHEN 20 * count(*) FILTER (sale_dollars IS NULL) > count(*) THEN 'null_rate'
                ELSE 'loaded' END AS verdict
    FROM typed
    GROUP BY run_id
),
new_keys AS (
    SELECT min(run_id) AS run_id
    FROM typed JOIN verdicts USING (run_id) ANTI JOIN invoice_facts USING (invoice_item_number)
    WHERE verdict = 'loaded'
    GROUP BY invoice_item_number
)
SELECT *, (SELECT count(*) FROM new_keys WHERE new_keys.run_id = verdicts.run_id) AS inserted FROM verdicts
