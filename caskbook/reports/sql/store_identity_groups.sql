-- By Unicode's rules ß is SS in upper case, which DuckDB does not do by itself.
WITH RECURSIVE places AS (
    SELECT DISTINCT store_number, if(store_location ^@ 'POINT (', store_location, NULL) AS point,
           nullif(zip_code, '') AS zip_code, nullif(upper(replace(trim(address, ' '), 'ß', 'SS')), '') AS street
    FROM invoice_facts
    WHERE store_number != ''
),
links AS MATERIALIZED (
    SELECT DISTINCT a.store_number, b.store_number AS neighbor_number
    FROM places AS a, places AS b
    WHERE a.store_number = b.store_number OR a.point = b.point OR (a.zip_code = b.zip_code AND a.street = b.street)
),
{{store_groups}}
SELECT store_number, first_store AS group_id, stores AS group_size, dollars AS group_sale_dollars FROM store_groups
