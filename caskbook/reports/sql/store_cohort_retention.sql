WITH lines AS (
    SELECT store_number, sale_dollars, date_trunc('month', sale_date)::DATE AS sale_month,
           min(sale_month) OVER (PARTITION BY store_number) AS cohort_month
    FROM invoice_facts
    WHERE store_number != '' AND sale_date BETWEEN '2012-01-01' AND '2020-02-29'
),
cohorts AS (SELECT cohort_month, count(DISTINCT store_number) AS cohort_stores FROM lines GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INT AS months_since,
       count(DISTINCT store_number) AS active_stores, cohort_stores, active_stores / cohort_stores AS retention,
       sum(sale_dollars) AS total_sale_dollars
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_stores
