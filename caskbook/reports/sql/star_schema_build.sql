WITH stores AS (
    SELECT DISTINCT ON (store_number) store_number, store_name, city, county
    FROM invoice_facts
    WHERE store_number != ''
    ORDER BY sale_date DESC NULLS LAST, invoice_item_number DESC
),
items AS (
    SELECT DISTINCT ON (item_number) item_number, item_description, category_name, vendor_name
    FROM invoice_facts
    WHERE item_number != ''
    ORDER BY sale_date DESC NULLS LAST, invoice_item_number DESC
)
SELECT *
FROM (SELECT invoice_item_number, sale_date, store_number, item_number, sale_dollars FROM invoice_facts)
LEFT JOIN stores USING (store_number)
LEFT JOIN items USING (item_number)
