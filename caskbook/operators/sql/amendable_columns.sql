sale_date, store_name, bottles_sold, sale_dollars, volume_sold_liters, volume_sold_gallons
