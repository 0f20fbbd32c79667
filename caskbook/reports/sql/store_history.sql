WITH days AS (
    SELECT DISTINCT ON (store_number, sale_date)
           store_number, sale_date, struct_pack(store_name, address, city, zip_code) AS state
    FROM invoice_facts
    WHERE store_number != '' AND sale_date IS NOT NULL AND address IS NOT NULL
    ORDER BY invoice_item_number DESC
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY store_number ORDER BY sale_date)
              - row_number() OVER (PARTITION BY store_number, state ORDER BY sale_date) AS run
    FROM days
)
SELECT store_number, min(sale_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY store_number ORDER BY valid_from) - 1 AS valid_to,
       state.store_name, state.address, state.city, state.zip_code, count(*) AS sale_days
FROM numbered
GROUP BY store_number, state, run
