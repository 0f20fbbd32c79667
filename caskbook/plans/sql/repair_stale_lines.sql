WITH {{paired}},
stale AS (
    FROM paired
    WHERE source IS NOT NULL AND source IS DISTINCT FROM stored
      AND (source.sale_date BETWEEN '2012-01-01' AND {{mark}} OR stored.sale_date BETWEEN '2012-01-01' AND {{mark}})
),
signed AS (
    SELECT 1 AS sign, unnest(source) FROM stale
    UNION ALL
    SELECT -1, unnest(stored) FROM stale WHERE stored IS NOT NULL
)
SELECT sale_date, count(*) FILTER (sign < 0) AS lines_out, count(*) FILTER (sign > 0) AS lines_in,
       coalesce(sum(sign * sale_dollars), 0) AS dollar_change,
       coalesce(sum(sign * bottles_sold), 0) AS bottle_change,
       coalesce(sum(sign * volume_sold_liters), 0) AS liter_change
FROM signed
GROUP BY sale_date
