WITH months AS (
    SELECT category, date_trunc('month', sale_date)::DATE AS sale_month, sum(sale_dollars) AS dollars
    FROM invoice_facts
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT months.category, months.sale_month, months.dollars AS total_sale_dollars,
       sum(months.dollars) OVER (PARTITION BY months.category, year(months.sale_month) ORDER BY months.sale_month)
           AS year_to_date_dollars,
       earlier.dollars AS prior_year_dollars,
       if(earlier.dollars > 0, (months.dollars - earlier.dollars)::DOUBLE / earlier.dollars::DOUBLE, NULL) AS growth
FROM months
LEFT JOIN months AS earlier
    ON earlier.category IS NOT DISTINCT FROM months.category
    AND earlier.sale_month + INTERVAL 12 MONTH = months.sale_month
