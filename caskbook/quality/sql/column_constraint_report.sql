WITH {{typed_records}}
SELECT column_name, count(arrival) FILTER (coalesce(raw_value, '') = '') AS null_or_empty,
       count(*) FILTER (reason = 'missing_key') AS missing_key, count(*) FILTER (reason = 'bad_number') AS bad_number,
       count(*) FILTER (reason = 'overflow') AS overflow, count(*) FILTER (reason = 'too_long') AS too_long,
       max(length(raw_value))::INT AS max_raw_length, count(reason) = 0 AS passed
FROM rules LEFT JOIN fields USING (column_name)
GROUP BY column_name
