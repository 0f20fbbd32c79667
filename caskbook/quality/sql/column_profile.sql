WITH cells AS (
    SELECT column_name, value, count(*) AS lines
    FROM (SELECT COLUMNS(* EXCLUDE (_loaded_at))::TEXT FROM invoice_facts)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM invoice_facts) AS row_count,
       coalesce(max(lines) FILTER (value IS NULL), 0) AS null_rows,
       coalesce(max(lines) FILTER (value = ''), 0) AS empty_rows, count(value) AS distinct_values,
       coalesce(max(lines) FILTER (value IS NOT NULL), 0) AS top_value_rows
FROM (DESCRIBE SELECT * EXCLUDE (_loaded_at) FROM invoice_facts) LEFT JOIN cells USING (column_name)
GROUP BY column_name
