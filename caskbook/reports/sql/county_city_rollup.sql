-- By Unicode's rules ß is SS in upper case, which DuckDB does not do by itself.
WITH lines AS (
    SELECT year(sale_date)::INT AS sale_year, nullif(upper(replace(trim(county, ' '), 'ß', 'SS')), '') AS county,
           nullif(upper(replace(trim(city, ' '), 'ß', 'SS')), '') AS city, store_number, sale_dollars, volume_sold_liters
    FROM invoice_facts
)
SELECT CASE grouping(sale_year, county, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'county' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       sale_year, county, city, count(*) AS transaction_count, count(DISTINCT nullif(store_number, '')) AS store_count,
       sum(sale_dollars) AS total_sale_dollars, sum(volume_sold_liters) AS total_volume_liters
FROM lines
GROUP BY ROLLUP (sale_year, county, city)
