WITH invoices AS (
    SELECT regexp_replace(invoice_item_number, '-[^-]*$', '') AS invoice,
           list_sort(list(json_array(sale_date, store_number, item_number, bottles_sold::TEXT)::TEXT)) AS content,
           count(*) AS line_count, sum(sale_dollars) AS total_sale_dollars
    FROM invoice_facts
    GROUP BY invoice
)
SELECT invoice, min(invoice) OVER (PARTITION BY content) AS original_invoice, line_count, total_sale_dollars
FROM invoices
QUALIFY invoice != original_invoice
