WITH {{typed_records}},
stored AS (FROM invoice_facts),
batch AS (FROM typed WHERE is_valid AND sale_date BETWEEN '2012-01-01' AND '2020-02-29'),
{{merged}}
SELECT date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS fact_rows,
       count(*) FILTER (merge_action = 'inserted') AS inserted_keys,
       count(*) FILTER (merge_action = 'updated') AS updated_keys,
       sum(record_count)::BIGINT AS staged_records, sum(sale_dollars) AS total_sale_dollars
FROM merged
GROUP BY ALL
