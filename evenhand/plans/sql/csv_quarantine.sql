SELECT file_id, line_no, reason, line FROM export_lines WHERE reason IS NOT NULL
