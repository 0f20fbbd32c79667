WITH RECURSIVE {{typed_records}},
steps(step, since_date, until_date, status, mark_after) AS (
    SELECT 0, NULL::DATE, NULL::DATE, NULL::TEXT, NULL::DATE
    UNION ALL
    SELECT step + 1, since, until,
           CASE WHEN since > until THEN 'skipped' WHEN count(record_id) > 0 THEN 'failed' ELSE 'success' END AS outcome,
           if(outcome = 'success', until, mark_after)
    FROM (SELECT step, mark_after,
                 if(step IN (0, 3), DATE '2019-01-01', coalesce(mark_after + 1, DATE '2012-01-01')) AS since,
                 if(step IN (0, 3), DATE '2019-01-07', DATE '2019-12-31') AS until
          FROM steps
          WHERE step < 4)
    LEFT JOIN (FROM typed WHERE NOT is_valid) ON sale_date BETWEEN since AND until
    GROUP BY step, since, until, mark_after
),
loaded AS (
    SELECT step, record_id, invoice_item_number, sale_dollars,
           row_number() OVER (PARTITION BY invoice_item_number ORDER BY step, record_id) AS nth
    FROM steps JOIN typed ON status = 'success' AND sale_date BETWEEN since_date AND until_date
),
counts AS (SELECT step, count(*) AS records, count(*) FILTER (nth = 1) AS new_keys FROM loaded GROUP BY step),
contents AS (
    SELECT steps.step, sale_dollars
    FROM steps JOIN loaded ON loaded.step <= steps.step
    QUALIFY nth = max(nth) OVER (PARTITION BY steps.step, invoice_item_number)
),
totals AS (SELECT step, count(*) AS lines, sum(sale_dollars) AS total_sale_dollars FROM contents GROUP BY step)
SELECT step, status, since_date, until_date, coalesce(records, 0) AS records_loaded, coalesce(new_keys, 0) AS inserted,
       records_loaded - inserted AS updated, mark_after, coalesce(lines, 0) AS fact_rows, total_sale_dollars
FROM steps LEFT JOIN counts USING (step) LEFT JOIN totals USING (step)
WHERE step > 0
