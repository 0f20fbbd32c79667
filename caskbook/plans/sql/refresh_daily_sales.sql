WITH {{typed_records}},
stored AS (FROM invoice_facts),
batch AS (FROM typed WHERE is_valid AND sale_date BETWEEN '2019-03-25' AND '2019-04-30'),
{{merged}},
touched(day) AS (
    SELECT sale_date FROM merged WHERE merge_action != 'untouched'
    UNION
    SELECT first_sale_date FROM merged WHERE merge_action = 'updated'
)
SELECT sale_date, {{daily_totals}}, EXISTS (FROM touched WHERE day IS NOT DISTINCT FROM sale_date) AS refreshed
FROM merged
GROUP BY sale_date
