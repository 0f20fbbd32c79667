WITH {{page_records}},
counts AS (
    SELECT page_id, count(row_no) AS record_count,
           count(row_no) FILTER (coalesce(invoice_line_no, '') = '') AS missing_keys,
           count(row_no) FILTER (coalesce(date[:10], '') NOT BETWEEN raw.since_date::TEXT AND raw.until_date::TEXT)
               AS out_of_window
    FROM readable LEFT JOIN raw USING (page_id)
    GROUP BY page_id
)
SELECT page_id, pull_id, record_count, missing_keys, out_of_window,
       CASE WHEN record_count IS NULL THEN 'unreadable'
            WHEN missing_keys > 0 THEN 'rejected'
            WHEN out_of_window > 0 THEN 'warned'
            ELSE 'passed' END AS verdict
FROM landed_pages LEFT JOIN counts USING (page_id)
