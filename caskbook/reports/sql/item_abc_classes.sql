WITH sold AS (
    SELECT store_number, item_number, sum(sale_dollars) AS total_sale_dollars
    FROM invoice_facts
    WHERE store_number != '' AND item_number != ''
    GROUP BY ALL
    HAVING total_sale_dollars > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS item_rank, sum(total_sale_dollars) OVER best AS so_far,
           sum(total_sale_dollars) OVER (PARTITION BY store_number) AS overall
    FROM sold
    WINDOW best AS (PARTITION BY store_number ORDER BY total_sale_dollars DESC, item_number)
)
SELECT * EXCLUDE (so_far, overall), so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN so_far - total_sale_dollars < 0.8 * overall THEN 'A'
            WHEN so_far - total_sale_dollars < 0.95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
