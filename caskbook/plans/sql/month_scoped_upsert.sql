WITH {{typed_records}},
stored AS (FROM invoice_facts),
batch AS (FROM typed WHERE is_valid AND sale_date BETWEEN '2019-04-01' AND '2019-04-07'),
{{merged}},
moves AS (
    SELECT merge_action, sale_dollars, date_trunc('month', first_sale_date)::DATE AS old_month,
           date_trunc('month', sale_date)::DATE AS new_month,
           merge_action = 'updated' AND old_month IS DISTINCT FROM new_month AS moved
    FROM merged
),
sides AS (
    SELECT *, old_month AS sale_month, false AS is_after FROM moves WHERE merge_action != 'inserted'
    UNION ALL
    SELECT *, new_month, true FROM moves
)
SELECT sale_month, count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (merge_action = 'inserted') AS inserted,
       count(*) FILTER (moved AND is_after) AS moved_in, count(*) FILTER (moved AND NOT is_after) AS moved_out,
       count(*) FILTER (is_after) AS rows_after, bool_or(merge_action != 'untouched') AS rewritten,
       sum(sale_dollars) FILTER (is_after) AS total_sale_dollars
FROM sides
GROUP BY ALL
