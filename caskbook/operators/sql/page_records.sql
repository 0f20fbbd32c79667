-- `readable` pages with their records as a list, each record in `objects`, and its declared fields in `raw`.
arrays AS (
    SELECT * EXCLUDE (body), if(json_valid(body), body, 'null')::JSON AS document FROM landed_pages
),
readable AS (
    SELECT * EXCLUDE (document), json_extract(document, '$[*]') AS records
    FROM arrays
    WHERE json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
),
objects AS (
    SELECT * EXCLUDE (records), generate_subscripts(records, 1)::INT AS row_no, unnest(records) AS record FROM readable
),
raw AS (
    SELECT row_number() OVER (ORDER BY page_id, row_no) AS arrival, * EXCLUDE (record),
           unnest(json_transform(record, '{
               "invoice_line_no": "TEXT", "date": "TEXT", "store": "TEXT", "name": "TEXT", "address": "TEXT",
               "city": "TEXT", "zipcode": "TEXT", "store_location": "TEXT", "county_number": "TEXT", "county": "TEXT",
               "category": "TEXT", "category_name": "TEXT", "vendor_no": "TEXT", "vendor_name": "TEXT",
               "itemno": "TEXT", "im_desc": "TEXT", "pack": "TEXT", "bottle_volume_ml": "TEXT",
               "state_bottle_cost": "TEXT", "state_bottle_retail": "TEXT", "sale_bottles": "TEXT",
               "sale_dollars": "TEXT", "sale_liters": "TEXT", "sale_gallons": "TEXT"}'))
    FROM objects
)
