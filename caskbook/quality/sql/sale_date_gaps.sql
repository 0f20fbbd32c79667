WITH calendar AS (SELECT unnest(generate_series(DATE '2012-01-01', {{mark}}, INTERVAL 1 DAY))::DATE AS sale_date),
missing AS (
    SELECT sale_date, sale_date - row_number() OVER (ORDER BY sale_date)::INT AS gap
    FROM calendar ANTI JOIN invoice_facts USING (sale_date)
)
SELECT min(sale_date) AS gap_start, max(sale_date) AS gap_end, count(*)::INT AS gap_days,
       count(*) FILTER (isodow(sale_date) <= 5)::INT AS weekdays
FROM missing
GROUP BY gap
