WITH RECURSIVE {{store_distances}},
links AS MATERIALIZED (FROM distances WHERE distance_km <= 1),
{{store_groups}}
SELECT store_number, first_store AS area_id, stores AS area_stores, dollars AS area_sale_dollars FROM store_groups
