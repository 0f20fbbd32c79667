WITH {{paired}}
SELECT if(source IS NULL, stored.sale_date, source.sale_date) AS sale_date,
       count(*) FILTER (source IS NOT DISTINCT FROM stored) AS equal_keys,
       count(*) FILTER (source IS NOT NULL AND stored IS NOT NULL AND source IS DISTINCT FROM stored) AS differing_keys,
       count(*) FILTER (stored IS NULL) AS source_only_keys, count(*) FILTER (source IS NULL) AS fact_only_keys,
       sum(source.sale_dollars) AS source_dollars, sum(stored.sale_dollars) AS fact_dollars
FROM paired
GROUP BY 1
