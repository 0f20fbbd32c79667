WITH {{page_records}},
used AS (
    SELECT page_id, pull_id, page_no, page_limit, size, count(*) OVER copies - 1 AS repeats
    FROM landed_pages LEFT JOIN (SELECT page_id, len(records) AS size FROM readable) USING (page_id)
    WINDOW copies AS (PARTITION BY pull_id, page_no)
    QUALIFY page_id = max(page_id) OVER copies
),
doubled AS (
    SELECT pull_id
    FROM raw SEMI JOIN used USING (page_id)
    WHERE invoice_line_no != ''
    GROUP BY pull_id, invoice_line_no
    HAVING count(DISTINCT page_id) > 1
),
pulls AS (
    SELECT pull_id, count(*) AS pages, sum(repeats)::BIGINT AS repeated_pages,
           count(*) FILTER (size IS NULL) AS unreadable_pages,
           greatest(max(page_no), 0) - count(*) FILTER (page_no > 0) AS missing_pages,
           coalesce(sum(size), 0)::BIGINT AS record_count,
           (SELECT count(*) FROM doubled WHERE doubled.pull_id = used.pull_id) AS doubled_keys,
           arg_max(coalesce(size < page_limit, false), page_no) AS ended
    FROM used
    GROUP BY pull_id
)
SELECT *, ended AND unreadable_pages = 0 AND missing_pages = 0 AND doubled_keys = 0 AS complete FROM pulls
