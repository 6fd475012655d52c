WITH per_file AS (
    SELECT agency_id, count(line_no) AS n_lines, count(reason) AS n_bad
    FROM export_files LEFT JOIN export_lines USING (file_id)
    GROUP BY agency_id, file_id
)
SELECT agency_id, count(*) AS n_files, count(*) FILTER (n_lines = 0) AS n_empty_files,
       sum(n_lines - n_bad)::BIGINT AS n_records, sum(n_bad)::BIGINT AS n_malformed
FROM per_file
GROUP BY agency_id
