WITH {{typed_records}}
SELECT record_id, field_name, run_id, reason, raw_value FROM fields JOIN raw USING (arrival) WHERE reason IS NOT NULL
