SELECT file_id, count(line_no) - count(reason) AS n_staged, count(reason) AS n_malformed
FROM export_files LEFT JOIN export_lines USING (file_id)
GROUP BY file_id
