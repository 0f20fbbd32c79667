SELECT field_name, field_value, count(*) AS estimated_rows
FROM source_records UNPIVOT (field_value FOR field_name IN (store, itemno, vendor_no, category))
GROUP BY field_name, field_value
HAVING 100 * estimated_rows >= (SELECT count(*) FROM source_records)
