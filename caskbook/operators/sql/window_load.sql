-- One load of `typed` into `stored`, over the window of the single row in `run`: its `outcome`, and the table `merged`.
taken AS (SELECT typed.*, run_at AS _loaded_at FROM typed JOIN run ON sale_date BETWEEN since_date AND until_date),
judged AS (
    SELECT *,
           CASE WHEN since_date > until_date THEN 'skipped'
                WHEN EXISTS (FROM taken WHERE NOT is_valid) THEN 'failed'
                ELSE 'success' END AS status
    FROM run
),
outcome AS (SELECT *, if(status = 'success', until_date, {{mark}}) AS mark_after FROM judged),
batch AS (SELECT taken.* FROM taken, outcome WHERE status = 'success'),
{{merged}}
