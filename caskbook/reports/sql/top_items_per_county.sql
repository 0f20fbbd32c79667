SELECT year(sale_date)::INT AS sale_year, county_number,
       row_number() OVER (PARTITION BY sale_year, county_number ORDER BY sum(sale_dollars) DESC, item_number)::INT
           AS item_rank,
       item_number, sum(sale_dollars) AS total_sale_dollars, sum(bottles_sold) AS total_bottles_sold
FROM invoice_facts
WHERE sale_date IS NOT NULL AND county_number IS NOT NULL AND item_number IS NOT NULL AND sale_dollars IS NOT NULL
GROUP BY sale_year, county_number, item_number
QUALIFY item_rank <= 10
