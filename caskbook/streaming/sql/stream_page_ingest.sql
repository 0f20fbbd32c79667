WITH {{page_records}},
{{typed}}
SELECT page_id, row_no, {{fact_columns}} FROM typed QUALIFY bool_and(is_valid) OVER (PARTITION BY page_id)
