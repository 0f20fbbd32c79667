SELECT category_name, sum(sale_dollars) AS total_sale_dollars, sum(bottles_sold) AS total_bottles_sold
FROM invoice_facts
GROUP BY category_name
