baskets AS (
    SELECT DISTINCT regexp_replace(invoice_item_number, '-[^-]*$', '') AS basket, item_number AS item
    FROM invoice_facts
    WHERE item_number IS NOT NULL
)
