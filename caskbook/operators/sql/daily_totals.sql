sum(sale_dollars) AS total_sale_dollars, sum(bottles_sold) AS total_bottles_sold,
sum(volume_sold_liters) AS total_volume_liters, count(*) AS transaction_count
