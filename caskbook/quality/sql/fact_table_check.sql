-- By Unicode's rules ß is SS in upper case, which DuckDB does not do by itself.
SELECT count(*) AS row_count, count(DISTINCT invoice_item_number) AS distinct_keys,
       count(*) - count(DISTINCT upper(replace(trim(invoice_item_number, ' '), 'ß', 'SS'))) AS lookalike_keys,
       count(*) - count(sale_date) AS undated_rows, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       max(_loaded_at) AS last_loaded_at, {{mark}} AS mark, count(*) FILTER (sale_date > {{mark}}) AS rows_after_mark
FROM invoice_facts
