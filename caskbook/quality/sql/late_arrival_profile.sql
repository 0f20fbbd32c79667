WITH {{states}},
steps AS (
    SELECT *, lag(state) OVER (PARTITION BY invoice_item_number ORDER BY record_id NULLS FIRST) AS state_before
    FROM states
)
SELECT (landed_at::DATE - sale_date)::INT AS lag_days, count(*) FILTER (state_before IS NULL) AS new_lines,
       count(state_before) AS corrections,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS cumulative_share
FROM steps
WHERE record_id IS NOT NULL AND sale_date IS NOT NULL AND state IS DISTINCT FROM state_before
GROUP BY lag_days
