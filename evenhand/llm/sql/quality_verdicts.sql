-- Each document's own measures, and the lines it loses for being frequent in its source.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS run
    FROM texts
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n
    FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
         range(3) AS shifts(shift)
    GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words,
           regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, md5(body) AS content, unnest(split(body, chr(10))) AS line FROM texts)
    WHERE len(line_words) > 0
),
judged AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised)
              > greatest(5, 0.005 * count(DISTINCT content) OVER (PARTITION BY source)) AS frequent
    FROM lines
),
by_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates,
           count(*) FILTER (WHERE frequent) AS lost_lines,
           sum(len(line_words)) FILTER (WHERE frequent) AS lost_words
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * coalesce(lost_words, 0) <= 50 * n_words AS kept,
       coalesce(lost_lines, 0) AS n_removed_lines,
       coalesce(lost_words, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_document USING (doc_id)
