-- From `objects`: every value that is not null in `members`, and each pull's schema changes in `field_changes`.
declared AS (SELECT column_name AS field_name FROM (DESCRIBE SELECT {{raw_fields}} FROM source_records)),
members AS (
    SELECT pull_id, page_id, row_no, member.key AS field_name, member.type, member.value ->> '$' AS text
    FROM objects, json_each(record) AS member
    WHERE member.type != 'NULL'
),
changed AS (
    SELECT pull_id, field_name, 'added' AS change_type, count(*) AS record_count
    FROM members ANTI JOIN declared USING (field_name)
    GROUP BY ALL
    UNION ALL
    SELECT pull_id, field_name, 'retyped', count(*)
    FROM members SEMI JOIN declared USING (field_name)
    WHERE type != 'VARCHAR' AND NOT (type = 'OBJECT' AND field_name = 'store_location')
    GROUP BY ALL
    UNION ALL
    SELECT pull_id, field_name, 'removed', 0
    FROM (SELECT DISTINCT pull_id, field_name FROM objects, declared) ANTI JOIN members USING (pull_id, field_name)
),
field_changes AS (
    SELECT *,
           CASE WHEN bool_or(change_type = 'retyped') OVER pull THEN 'halt'
                WHEN NOT bool_or(change_type = 'added') OVER pull THEN 'none'
                WHEN bool_or(change_type = 'removed') OVER pull THEN 'halt'
                ELSE 'add' END AS pull_action
    FROM changed
    WINDOW pull AS (PARTITION BY pull_id)
)
