WITH stored AS (
    SELECT *, store_number AS own_store,
           CASE WHEN coalesce(store_number, '') = '' AND count(DISTINCT nullif(store_number, '')) OVER invoice = 1
                THEN max(store_number) OVER invoice END AS invoice_store
    FROM invoice_facts
    WINDOW invoice AS (PARTITION BY regexp_replace(invoice_item_number, '-[^-]*$', ''))
),
cells AS (
    SELECT invoice_item_number, sale_date, attribute, nullif(value, '') AS value,
           nullif(if(attribute IN ('city', 'county'), own_store, item_number), '') AS giver,
           nullif(if(attribute IN ('city', 'county'), coalesce(invoice_store, own_store), item_number), '') AS taker
    FROM stored UNPIVOT INCLUDE NULLS (value FOR attribute IN (city, county, category_name, vendor_name))
),
found AS (
    SELECT gap.invoice_item_number, gap.attribute, donor.value
    FROM cells AS gap
    JOIN cells AS donor
        ON donor.attribute = gap.attribute AND donor.giver = gap.taker AND donor.sale_date <= gap.sale_date
    WHERE gap.value IS NULL AND donor.value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gap.invoice_item_number, gap.attribute
                               ORDER BY donor.sale_date DESC, donor.invoice_item_number DESC) = 1
),
taken AS (
    SELECT invoice_item_number, map(list(attribute), list(value)) AS fills, count(*) AS filled FROM found GROUP BY 1
)
SELECT invoice_item_number, sale_date, coalesce(invoice_store, store_number) AS store_number,
       coalesce(fills['city'], city) AS city, coalesce(fills['county'], county) AS county, item_number,
       coalesce(fills['category_name'], category_name) AS category_name,
       coalesce(fills['vendor_name'], vendor_name) AS vendor_name, sale_dollars,
       (coalesce(filled, 0) + (invoice_store IS NOT NULL)::INT)::INT AS filled_count
FROM stored LEFT JOIN taken USING (invoice_item_number)
