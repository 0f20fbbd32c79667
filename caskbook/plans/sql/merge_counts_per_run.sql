WITH {{states}},
steps AS (
    SELECT record_id, state,
           lag(state) OVER (PARTITION BY invoice_item_number ORDER BY run_id NULLS FIRST, record_id) AS state_before
    FROM states
),
runs AS (
    SELECT run_id, count(*) AS source_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
           count(*) FILTER (is_valid AND state_before IS NULL) AS inserted, count(state_before) AS updated,
           count(*) FILTER (is_valid AND state IS NOT DISTINCT FROM state_before) AS unchanged
    FROM typed LEFT JOIN steps USING (record_id)
    GROUP BY run_id
)
SELECT *, ((SELECT count(*) FROM invoice_facts) + sum(inserted) OVER (ORDER BY run_id))::BIGINT AS fact_rows_after
FROM runs
