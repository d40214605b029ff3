SELECT file_id, line_no, fields, header_width, balanced
FROM data_lines
