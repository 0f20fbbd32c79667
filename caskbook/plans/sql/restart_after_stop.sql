WITH run(since_date, until_date, run_at) AS (
    SELECT coalesce({{mark}} + 1, DATE '2012-01-01'), DATE '2019-12-31', TIMESTAMP '2020-01-01 06:00:00'
),
stored AS (FROM invoice_facts),
{{typed_records}},
{{window_load}}
SELECT sale_date, {{daily_totals}}, {{mark}} AS mark_after_stop, (SELECT mark_after FROM outcome) AS mark_after_restart
FROM merged
GROUP BY sale_date
