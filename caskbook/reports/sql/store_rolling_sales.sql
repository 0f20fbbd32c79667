WITH days AS (
    SELECT store_number, sale_date, sum(sale_dollars) AS day_dollars
    FROM invoice_facts
    WHERE store_number != '' AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(day_dollars) OVER (by_date RANGE INTERVAL 6 DAY PRECEDING) AS dollars_7d,
       sum(day_dollars) OVER (by_date RANGE INTERVAL 29 DAY PRECEDING) AS dollars_30d,
       (sale_date - lag(sale_date) OVER by_date)::INT AS days_since_previous
FROM days
WINDOW by_date AS (PARTITION BY store_number ORDER BY sale_date)
