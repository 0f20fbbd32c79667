SELECT sale_date, count(*) AS row_count, count(*) FILTER (store_number IS NULL) AS null_store_rows,
       count(*) FILTER (store_number = '') AS empty_store_rows, count(*) FILTER (sale_dollars = 0) AS zero_dollar_rows,
       count(*) FILTER (coalesce(store_number, '') = '' OR sale_dollars = 0) AS issue_rows
FROM invoice_facts
GROUP BY sale_date
