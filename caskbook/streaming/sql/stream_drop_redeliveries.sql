WITH {{typed_records}}
SELECT DISTINCT invoice_item_number, {{amendable_columns}} FROM typed WHERE is_valid
