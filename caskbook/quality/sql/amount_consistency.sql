WITH checks(invoice_item_number, rule_name, stored_value, exact) AS (
    SELECT invoice_item_number, 'dollars', sale_dollars, bottles_sold::DECIMAL(20, 0) * state_bottle_retail
    FROM invoice_facts
    UNION ALL
    SELECT invoice_item_number, 'liters', volume_sold_liters, bottles_sold::DECIMAL(20, 0) * bottle_volume_ml * 0.001
    FROM invoice_facts
    UNION ALL
    SELECT invoice_item_number, 'gallons', volume_sold_gallons, volume_sold_liters * 0.264172
    FROM invoice_facts
)
SELECT * EXCLUDE (exact), round(exact, 2)::DECIMAL(38, 2) AS expected_value
FROM checks
WHERE abs(stored_value - expected_value) > 0.01
