WITH {{page_records}},
{{typed}},
bad_pages AS (
    SELECT pull_id, page_id FROM landed_pages ANTI JOIN readable USING (page_id)
    UNION
    SELECT pull_id, page_id FROM typed WHERE NOT is_valid
),
stored AS (FROM invoice_facts),
batch AS (
    SELECT *, fetched_at AS _loaded_at
    FROM typed ANTI JOIN bad_pages ON bad_pages.pull_id = typed.pull_id AND bad_pages.page_id <= typed.page_id
),
{{merged}}
SELECT {{fact_columns}}, _loaded_at FROM merged
