WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
trigrams AS (
    SELECT *, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS trigram
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (SELECT *, count(trigram) OVER (PARTITION BY doc_id, trigram) > 1 AS repeats FROM trigrams),
covered AS (FROM repeats QUALIFY bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING)),
lines AS (
    SELECT doc_id, source, line,
           regexp_replace(lower(line), '[0-9]+', '0', 'g') AS folded,
           trim(regexp_replace(folded, '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS plain
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE plain != ''
),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY plain, source) > 10
              OR count(DISTINCT doc_id) OVER (PARTITION BY plain) > 100 AS goes
    FROM lines
),
by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (goes) AS removed,
           sum(if(goes, 0, length(plain))) / sum(length(plain)) AS share
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND coalesce(share, 1) >= 0.5 AS kept,
       coalesce(removed, 0) AS n_lines_removed, coalesce(share, 1) AS kept_share
FROM texts
LEFT JOIN by_lines USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS repeated FROM covered GROUP BY doc_id) USING (doc_id)
