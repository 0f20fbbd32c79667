WITH {{typed_records}},
run(since_date, until_date, run_at) AS (
    SELECT coalesce({{mark}} + 1, DATE '2012-01-01'), DATE '2019-12-31', TIMESTAMP '2020-01-01 06:00:00'
),
stored AS (FROM invoice_facts),
{{window_load}},
days AS (
    SELECT sale_date, bool_or(merge_action != 'untouched') AS is_merged,
           count(*) AS row_count, count(*) - count(sale_dollars) AS null_dollars,
           avg(count(*)) OVER earlier AS average_rows,
           CASE WHEN count(*) * count(*) OVER earlier > 3 * sum(count(*)) OVER earlier THEN 'volume'
                WHEN null_dollars * 20 > row_count THEN 'null_rate' END AS finding
    FROM merged
    WHERE sale_date IS NOT NULL
    GROUP BY sale_date
    WINDOW earlier AS (ORDER BY sale_date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
audited AS (
    SELECT days.* EXCLUDE (is_merged), if(count(finding) OVER () > 0, 'failed', status) AS status, until_date
    FROM outcome LEFT JOIN days ON is_merged
)
SELECT * EXCLUDE (until_date), if(status = 'success', until_date, {{mark}}) AS mark_after FROM audited
