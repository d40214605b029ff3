SELECT file_name AS source_file, line_no, col_no, period_label, ref_year, ref_month,
       label AS entity_name, fields[code_col] AS entity_code, header_name AS category, qty, amount
FROM file_cells
WHERE is_current AND stamp IS NOT NULL AND NOT is_fractional
