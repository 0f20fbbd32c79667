WITH {{baskets}},
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS item_baskets FROM baskets)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets_both, a.item_baskets AS baskets_a,
       b.item_baskets AS baskets_b, baskets_both / baskets_a AS confidence,
       baskets_both * (SELECT count(DISTINCT basket) FROM baskets) / (baskets_a * baskets_b) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.item < b.item
GROUP BY item_a, item_b, baskets_a, baskets_b
HAVING baskets_both >= 3
