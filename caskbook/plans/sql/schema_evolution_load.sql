WITH {{page_records}},
{{typed}},
{{field_changes}},
stored AS (FROM invoice_facts),
batch AS (FROM typed WHERE is_valid AND pull_id NOT IN (SELECT pull_id FROM field_changes WHERE pull_action = 'halt')),
{{merged}},
cells AS (
    SELECT invoice_item_number, field_name AS column_name, arg_max(text, arrival) AS cell_value
    FROM batch JOIN members USING (page_id, row_no) ANTI JOIN declared USING (field_name)
    GROUP BY ALL
)
SELECT cells.*, sale_dollars FROM cells JOIN merged USING (invoice_item_number)
