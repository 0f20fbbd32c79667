SELECT feed_name, last_loaded_date, last_run_at, records_loaded,
       coalesce(last_loaded_date + 1, DATE '2012-01-01') AS next_since, DATE '2020-02-29' AS next_until,
       CASE WHEN last_loaded_date IS NULL THEN 'no_mark'
            WHEN next_since > next_until THEN 'up_to_date'
            ELSE 'behind' END AS state,
       greatest(next_until - next_since + 1, 0)::INT AS pending_days
FROM (SELECT feed_name FROM load_marks UNION SELECT feed_name FROM load_runs) LEFT JOIN load_marks USING (feed_name)
