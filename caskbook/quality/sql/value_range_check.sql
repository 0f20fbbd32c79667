WITH ranges(column_name, low, high) AS (
    VALUES ('pack', 1, 500), ('bottle_volume_ml', 1, 10000),
           ('state_bottle_cost', 0.01, 10000), ('state_bottle_retail', 0.01, 10000),
           ('bottles_sold', 1, 10000), ('sale_dollars', 0.01, 10000),
           ('volume_sold_liters', 0.01, 1000), ('volume_sold_gallons', 0.01, 1000)
),
cells AS (
    FROM (SELECT COLUMNS('pack|bottle|sale_dollars|volume')::DECIMAL(12, 2) FROM invoice_facts)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (value < low) AS below_range, count(*) FILTER (value > high) AS above_range,
       count(cells.column_name) - count(value) AS null_rows, below_range + above_range = 0 AS passed
FROM ranges LEFT JOIN cells USING (column_name)
GROUP BY column_name
