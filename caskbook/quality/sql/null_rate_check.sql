SELECT _loaded_at::DATE AS load_date, count(*) AS row_count, count(*) - count(sale_dollars) AS null_dollars,
       null_dollars / row_count AS null_rate, 20 * null_dollars > row_count AS failed
FROM invoice_facts
GROUP BY load_date
