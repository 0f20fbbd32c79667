WITH {{page_records}}
SELECT page_id, row_no, pull_id, {{raw_fields}} FROM raw
