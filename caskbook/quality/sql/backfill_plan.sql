WITH {{paired}},
stale AS (
    SELECT source.sale_date AS day, stored IS NULL AS is_missing,
           day - dense_rank() OVER (ORDER BY source.sale_date)::INT AS streak
    FROM paired
    WHERE source.sale_date BETWEEN '2012-01-01' AND {{mark}} AND source IS DISTINCT FROM stored
)
SELECT min(day) AS since_date, max(day) AS until_date,
       count(*) FILTER (is_missing) AS missing_keys, count(*) FILTER (NOT is_missing) AS changed_keys
FROM stale
GROUP BY streak, date_trunc('month', day)
