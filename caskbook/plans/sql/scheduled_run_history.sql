WITH RECURSIVE {{typed_records}},
calls AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY feed_name ORDER BY run_id) AS nth,
           run_id IN (SELECT run_id FROM typed WHERE NOT is_valid) AS has_fault
    FROM load_runs
),
steps(feed_name, nth, run_id, mark_before, since_date, until_date, status, mark_after) AS (
    SELECT DISTINCT feed_name, 0::BIGINT, NULL::BIGINT, NULL::DATE, NULL::DATE, NULL::DATE, NULL::TEXT, last_loaded_date
    FROM load_runs LEFT JOIN load_marks USING (feed_name)
    UNION ALL
    SELECT calls.feed_name, calls.nth, calls.run_id, mark_after,
           coalesce(since_arg, mark_after + 1, DATE '2012-01-01') AS since,
           coalesce(until_arg, started_at::DATE - 1) AS until,
           CASE WHEN since > until THEN 'skipped' WHEN has_fault THEN 'failed' ELSE 'success' END AS outcome,
           if(outcome = 'success', until, mark_after)
    FROM steps JOIN calls ON calls.feed_name = steps.feed_name AND calls.nth = steps.nth + 1
)
SELECT run_id, feed_name, status, since_date, until_date,
       count(record_id) FILTER (status = 'success') AS records_loaded,
       count(record_id) FILTER (
           status = 'success' AND coalesce(date[:10], '') NOT BETWEEN since_date::TEXT AND until_date::TEXT
       ) AS out_of_window,
       if(status = 'success', greatest(since_date - mark_before - 1, 0), 0)::INT AS gap_days, mark_after
FROM steps LEFT JOIN source_records USING (run_id)
WHERE nth > 0
GROUP BY run_id, feed_name, status, since_date, until_date, mark_before, mark_after
