-- From `raw`, whose `arrival` is unique: `fields`, one row per record and field with its fault, and `typed`.
rules(column_name, field_name, kind, bound) AS (
    VALUES ('invoice_item_number', 'invoice_line_no', 'key', 50),
           ('sale_date', 'date', 'date', NULL),
           ('store_number', 'store', 'text', 20),
           ('store_name', 'name', 'text', 255),
           ('address', 'address', 'text', 500),
           ('city', 'city', 'text', 100),
           ('zip_code', 'zipcode', 'text', 20),
           ('store_location', 'store_location', 'location', 255),
           ('county_number', 'county_number', 'text', 20),
           ('county', 'county', 'text', 100),
           ('category', 'category', 'text', 20),
           ('category_name', 'category_name', 'text', 255),
           ('vendor_number', 'vendor_no', 'text', 20),
           ('vendor_name', 'vendor_name', 'text', 255),
           ('item_number', 'itemno', 'text', 20),
           ('item_description', 'im_desc', 'text', 500),
           ('pack', 'pack', 'integer', 10000000000),
           ('bottle_volume_ml', 'bottle_volume_ml', 'integer', 10000000000),
           ('state_bottle_cost', 'state_bottle_cost', 'amount', 100000000),
           ('state_bottle_retail', 'state_bottle_retail', 'amount', 100000000),
           ('bottles_sold', 'sale_bottles', 'integer', 10000000000),
           ('sale_dollars', 'sale_dollars', 'amount', 10000000000),
           ('volume_sold_liters', 'sale_liters', 'amount', 100000000),
           ('volume_sold_gallons', 'sale_gallons', 'amount', 100000000)
),
located AS (
    SELECT *,
           if(json_valid(store_location), store_location, '{}') -> '$.coordinates' AS xy,
           CASE WHEN NOT starts_with(store_location, '{') THEN store_location
                WHEN regexp_full_match(xy, '\[[-+.\deE]+,[-+.\deE]+\]')
                THEN 'POINT (' || (xy ->> 0) || ' ' || (xy ->> 1) || ')' END AS point
    FROM raw
),
fields AS (
    SELECT arrival, column_name, field_name, raw_value,
           CASE WHEN coalesce(raw_value, '') = '' THEN if(kind = 'key', 'missing_key', NULL)
                WHEN kind IN ('key', 'text') THEN if(length(raw_value) > bound, 'too_long', NULL)
                WHEN kind = 'location' THEN if(length(point) > bound, 'too_long', NULL)
                WHEN kind = 'date' THEN NULL
                WHEN kind = 'integer' AND NOT regexp_full_match(raw_value, '[\s\v]*[+-]?\d+[\s\v]*') THEN 'bad_number'
                WHEN NOT regexp_full_match(raw_value, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                THEN 'bad_number'
                WHEN coalesce(abs(TRY_CAST(raw_value AS DECIMAL(18, 2))) >= bound, true) THEN 'overflow' END AS reason
    FROM (SELECT arrival, point, {{raw_fields}} FROM located)
        UNPIVOT INCLUDE NULLS (raw_value FOR field_name IN ({{raw_fields}}))
    JOIN rules USING (field_name)
),
typed AS (
    SELECT * EXCLUDE (xy, point, {{raw_fields}}),
           invoice_line_no AS invoice_item_number,
           if(regexp_full_match(date[:10], '\d{4}-\d\d?-\d\d?') AND date >= '0001', TRY_CAST(date[:10] AS DATE), NULL)
               AS sale_date,
           store AS store_number, name AS store_name, address, city, zipcode AS zip_code, point AS store_location,
           county_number, county, category, category_name, vendor_no AS vendor_number, vendor_name,
           itemno AS item_number, im_desc AS item_description,
           TRY_CAST(pack AS DECIMAL(10, 0)) AS pack,
           TRY_CAST(bottle_volume_ml AS DECIMAL(10, 0)) AS bottle_volume_ml,
           TRY_CAST(state_bottle_cost AS DECIMAL(10, 2)) AS state_bottle_cost,
           TRY_CAST(state_bottle_retail AS DECIMAL(10, 2)) AS state_bottle_retail,
           TRY_CAST(sale_bottles AS DECIMAL(10, 0)) AS bottles_sold,
           TRY_CAST(sale_dollars AS DECIMAL(12, 2)) AS sale_dollars,
           TRY_CAST(sale_liters AS DECIMAL(10, 2)) AS volume_sold_liters,
           TRY_CAST(sale_gallons AS DECIMAL(10, 2)) AS volume_sold_gallons,
           arrival NOT IN (SELECT arrival FROM fields WHERE reason IS NOT NULL) AS is_valid
    FROM located
)
