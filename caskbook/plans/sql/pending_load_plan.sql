WITH {{typed_records}},
feeds AS (
    SELECT feed_name, coalesce(last_loaded_date + 1, DATE '2012-01-01') AS since_date, DATE '2020-02-29' AS until_date
    FROM load_marks
),
records AS (SELECT *, invoice_item_number IN (SELECT invoice_item_number FROM invoice_facts) AS is_stored FROM typed)
SELECT feed_name, since_date, until_date, count(record_id) AS window_records,
       count(*) FILTER (NOT is_valid) AS invalid_records,
       count(DISTINCT invoice_item_number) FILTER (is_valid AND NOT is_stored) AS new_keys,
       count(DISTINCT invoice_item_number) FILTER (is_valid AND is_stored) AS known_keys,
       CASE WHEN since_date > until_date THEN 'skipped'
            WHEN invalid_records > 0 THEN 'failed'
            ELSE 'success' END AS outcome
FROM feeds LEFT JOIN records ON sale_date BETWEEN since_date AND until_date
GROUP BY feed_name, since_date, until_date
