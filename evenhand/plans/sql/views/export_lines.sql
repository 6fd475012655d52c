-- Every record of every export, as a list of unquoted fields with the reason it is malformed.
WITH files AS (
    SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines FROM export_files
), numbered AS (
    SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM files
), split AS (
    SELECT *, [
        nullif(nullif(
            CASE WHEN starts_with(field, '"')
                 THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                 ELSE field END,
            ''), 'N/A')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)
    ] AS f
    FROM numbered
    WHERE line_no > 1 AND line <> ''
)
SELECT *,
       CASE WHEN len(f) <> 16 THEN 'field_count'
            WHEN list_bool_or([NOT regexp_full_match(field, '[+-]?[0-9]{1,9}')
                               FOR field IN list_select(f, [1, 5, 7, 8, 9, 10, 11, 14, 16])])
            THEN 'bad_integer' END AS reason
FROM split
