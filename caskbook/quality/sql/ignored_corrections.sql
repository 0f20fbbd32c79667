WITH {{paired}},
compared AS (
    SELECT invoice_item_number, record_id, facts.sale_dollars AS stored_sale_dollars,
           to_json(latest) AS received, to_json(facts) AS kept,
           list_filter(
               ['store_number', 'address', 'city', 'zip_code', 'store_location', 'county_number', 'county', 'category',
                'category_name', 'vendor_number', 'vendor_name', 'item_number', 'item_description', 'pack',
                'bottle_volume_ml', 'state_bottle_cost', 'state_bottle_retail'],
               lambda field: (received ->> field) IS DISTINCT FROM (kept ->> field)) AS differing
    FROM latest JOIN invoice_facts AS facts USING (invoice_item_number)
)
SELECT invoice_item_number, record_id, array_to_string(differing, ',') AS differing_columns,
       len(differing)::INT AS differing_count, stored_sale_dollars
FROM compared
WHERE len(differing) > 0
