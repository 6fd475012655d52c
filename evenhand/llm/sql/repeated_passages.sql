-- A word is removed if a 13-word window over it also starts in a document with a smaller id.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS run
    FROM texts
),
starts AS (
    SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats
    FROM places
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM starts
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (WHERE removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
