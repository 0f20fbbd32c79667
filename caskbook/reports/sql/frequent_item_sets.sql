WITH RECURSIVE {{baskets}},
threshold AS (SELECT greatest(10, count(DISTINCT basket) / 2000) AS needed FROM baskets),
found(basket, items) AS (
    SELECT basket, [item] FROM baskets QUALIFY count(*) OVER (PARTITION BY item) >= (FROM threshold)
    UNION ALL
    SELECT basket, list_append(items, item) AS grown
    FROM found JOIN baskets USING (basket)
    WHERE item > items[-1] AND len(items) < 4
    QUALIFY count(*) OVER (PARTITION BY grown) >= (FROM threshold)
)
SELECT items[1] AS item_1, items[2] AS item_2, items[3] AS item_3, items[4] AS item_4, len(items)::INT AS set_size,
       count(*) AS basket_count
FROM found
WHERE len(items) > 1
GROUP BY items
