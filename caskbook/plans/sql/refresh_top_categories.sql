WITH {{typed_records}},
stored AS (FROM invoice_facts),
batch AS (FROM typed WHERE is_valid),
{{merged}},
earlier AS (
    SELECT category_name AS name_before, sum(sale_dollars) AS dollars_before,
           row_number() OVER (ORDER BY dollars_before DESC NULLS LAST, category_name NULLS LAST)::INT AS rank_before
    FROM stored
    GROUP BY category_name
),
later AS (
    SELECT category_name, sum(sale_dollars) AS total_sale_dollars, sum(bottles_sold) AS total_bottles_sold
    FROM merged
    GROUP BY category_name
)
SELECT later.*, dollars_before, rank_before,
       row_number() OVER (ORDER BY total_sale_dollars DESC NULLS LAST, category_name NULLS LAST)::INT AS rank_after
FROM later LEFT JOIN earlier ON category_name IS NOT DISTINCT FROM name_before
