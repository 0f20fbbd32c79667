SELECT run_id, feed_name, started_at, count(record_id) AS record_count,
       count(DISTINCT nullif(invoice_line_no, '')) AS distinct_keys, max(landed_at) AS last_landed_at,
       (epoch_us(last_landed_at) - epoch_us(started_at)) / 1e6 AS latency_seconds,
       if(latency_seconds > 0, record_count / latency_seconds, NULL) AS records_per_second
FROM load_runs LEFT JOIN source_records USING (run_id)
GROUP BY run_id, feed_name, started_at
