WITH days AS (SELECT sale_date, count(*) AS row_count FROM invoice_facts WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT days.sale_date, days.row_count, count(earlier.row_count) AS baseline_days,
       avg(earlier.row_count) AS average_rows,
       coalesce(days.row_count * baseline_days > 3 * sum(earlier.row_count), false) AS flagged
FROM days LEFT JOIN days AS earlier ON days.sale_date - earlier.sale_date BETWEEN 1 AND 30
GROUP BY days.sale_date, days.row_count
