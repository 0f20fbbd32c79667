WITH {{states}},
reports AS (SELECT (DATE '2019-04-01' + to_months(range))::DATE AS report_date FROM range(13)),
known AS (
    SELECT report_date, date_trunc('month', sale_date)::DATE AS sale_month, sale_dollars, bottles_sold
    FROM reports JOIN states ON record_id IS NULL OR landed_at < report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, invoice_item_number ORDER BY record_id DESC NULLS LAST) = 1
),
months AS (
    SELECT report_date, sale_month, count(*) AS lines, sum(sale_dollars) AS dollars, sum(bottles_sold) AS bottles
    FROM known
    GROUP BY ALL
),
previous AS (
    SELECT (report_date + INTERVAL 1 MONTH)::DATE AS report_date, sale_month, dollars
    FROM months
    WHERE months.report_date < '2020-04-01'
)
SELECT coalesce(months.report_date, previous.report_date) AS report_date,
       coalesce(months.sale_month, previous.sale_month) AS sale_month,
       coalesce(lines, 0) AS transaction_count, months.dollars AS total_sale_dollars, bottles AS total_bottles_sold,
       if(months.report_date = '2019-04-01', NULL, coalesce(months.dollars, 0) - coalesce(previous.dollars, 0))
           AS dollar_change
FROM months
FULL JOIN previous
    ON months.report_date = previous.report_date AND months.sale_month IS NOT DISTINCT FROM previous.sale_month
