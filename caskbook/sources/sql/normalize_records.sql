WITH {{typed_records}}
SELECT record_id, {{fact_columns}} FROM typed WHERE is_valid
