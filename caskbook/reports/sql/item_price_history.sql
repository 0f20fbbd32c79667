WITH prices AS (
    SELECT item_number, sale_date, state_bottle_retail AS price, count(*) AS lines,
           sum(sum(bottles_sold)) OVER (PARTITION BY item_number, sale_date) AS bottles
    FROM invoice_facts
    WHERE item_number IS NOT NULL AND sale_date IS NOT NULL AND state_bottle_retail IS NOT NULL
    GROUP BY item_number, sale_date, price
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY item_number ORDER BY sale_date)
              - row_number() OVER (PARTITION BY item_number, price ORDER BY sale_date) AS run
    FROM (SELECT DISTINCT ON (item_number, sale_date) * FROM prices ORDER BY lines DESC, price DESC)
)
SELECT item_number, min(sale_date) AS first_date, max(sale_date) AS last_date, price,
       lag(price) OVER (PARTITION BY item_number ORDER BY first_date) AS previous_price,
       sum(bottles) AS total_bottles_sold
FROM numbered
GROUP BY item_number, price, run
