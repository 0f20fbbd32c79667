WITH {{typed_records}}
SELECT date_trunc('hour', raw.landed_at) AS window_start, count(*) AS record_count,
       count(*) FILTER (NOT is_valid) AS invalid_records, count(*) FILTER (sale_date IS NULL) AS undated_records,
       count(*) FILTER (coalesce(raw.store, '') = '') AS null_store_records,
       count(*) FILTER (coalesce(raw.sale_dollars, '') = '') AS null_dollar_records,
       invalid_records > 0 OR 20 * null_dollar_records > record_count AS alert
FROM typed JOIN raw USING (arrival)
GROUP BY window_start
