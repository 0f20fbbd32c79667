WITH {{paired}}
SELECT invoice_item_number, if(stored IS NULL, 'insert', 'update') AS change_type, record_id,
       stored.sale_date AS old_sale_date, stored.store_name AS old_store_name,
       stored.bottles_sold AS old_bottles_sold, stored.sale_dollars AS old_sale_dollars,
       stored.volume_sold_liters AS old_volume_sold_liters, stored.volume_sold_gallons AS old_volume_sold_gallons,
       source.sale_date AS new_sale_date, source.store_name AS new_store_name,
       source.bottles_sold AS new_bottles_sold, source.sale_dollars AS new_sale_dollars,
       source.volume_sold_liters AS new_volume_sold_liters, source.volume_sold_gallons AS new_volume_sold_gallons
FROM paired
WHERE source IS NOT NULL AND source IS DISTINCT FROM stored
