-- The lines of the current extracts that the analysis keeps.
SELECT l.file_id, d.file_name AS source_file, l.line_no, d.prefix_measure AS measure_name,
       try_strptime(l.fields[l.period_col], '%m/%Y')::DATE AS period_start,
       nullif(regexp_extract(l.label, '^[0-9]{6}'), '') AS entity_code,
       CASE WHEN l.label <> '' THEN l.label_name END AS entity_name,
       coalesce(c.number, 0)::DECIMAL(18, 2) AS total
FROM data_lines l
JOIN deliveries d USING (file_id)
LEFT JOIN file_cells c ON (c.file_id, c.line_no) = (l.file_id, l.line_no) AND c.col_no = l.total_col
WHERE d.is_current AND d.prefix_measure IS NOT NULL AND l.label_col IS NOT NULL AND NOT l.is_footer
  AND regexp_full_match(l.fields[l.period_col], '(0?[1-9]|1[0-2])/[0-9]{4}')
  AND right(l.fields[l.period_col], 4) >= '1900'
