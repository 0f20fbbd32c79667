WITH centred AS (
    SELECT category, item_number, count(DISTINCT state_bottle_retail) OVER item > 1 AS repriced,
           ln(state_bottle_retail) - avg(ln(state_bottle_retail)) OVER item AS x,
           ln(bottles_sold) - avg(ln(bottles_sold)) OVER item AS y
    FROM invoice_facts
    WHERE category IS NOT NULL AND item_number IS NOT NULL AND bottles_sold > 0 AND state_bottle_retail > 0
    WINDOW item AS (PARTITION BY category, item_number)
)
SELECT category, count(*) AS row_count, count(DISTINCT item_number) AS item_count,
       if(bool_or(repriced), sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred
GROUP BY category
