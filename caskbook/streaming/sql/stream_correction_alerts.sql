WITH {{typed_records}}
SELECT record_id, invoice_item_number, stored.sale_date AS old_sale_date, typed.sale_date AS new_sale_date,
       stored.sale_dollars AS old_sale_dollars, typed.sale_dollars AS new_sale_dollars,
       (coalesce(new_sale_dollars, 0) - coalesce(old_sale_dollars, 0))::DECIMAL(38, 2) AS dollar_change
FROM typed JOIN invoice_facts AS stored USING (invoice_item_number)
WHERE is_valid AND (old_sale_date IS DISTINCT FROM new_sale_date OR old_sale_dollars IS DISTINCT FROM new_sale_dollars)
