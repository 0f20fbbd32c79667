WITH {{page_records}},
{{field_changes}}
SELECT * FROM field_changes
