-- By Unicode's rules ß is SS in upper case, which DuckDB does not do by itself.
WITH pairs(entity, code, name, sale_date) AS (
    SELECT 'store', store_number, store_name, sale_date FROM invoice_facts
    UNION ALL SELECT 'county', county_number, county, sale_date FROM invoice_facts
    UNION ALL SELECT 'category', category, category_name, sale_date FROM invoice_facts
    UNION ALL SELECT 'vendor', vendor_number, vendor_name, sale_date FROM invoice_facts
    UNION ALL SELECT 'item', item_number, item_description, sale_date FROM invoice_facts
),
names AS (
    SELECT entity, code, name, count(*) AS row_count, min(sale_date) AS first_date, max(sale_date) AS last_date
    FROM pairs
    WHERE code IS NOT NULL AND name IS NOT NULL
    GROUP BY ALL
)
SELECT *, name = first(name) OVER best AS preferred,
       upper(replace(trim(name, ' '), 'ß', 'SS'))
           = upper(replace(trim(first(name) OVER best, ' '), 'ß', 'SS')) AS same_spelling
FROM names
WINDOW best AS (PARTITION BY entity, code ORDER BY row_count DESC, name)
QUALIFY count(*) OVER (PARTITION BY entity, code) > 1
