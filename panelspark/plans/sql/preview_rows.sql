SELECT prefix_measure AS measure_name,
       row_number() OVER (PARTITION BY prefix_measure ORDER BY file_name, line_no)::INT AS row_no,
       file_name, line_no, fields
FROM data_lines
JOIN deliveries USING (file_id)
WHERE is_current AND prefix_measure IS NOT NULL
QUALIFY row_no <= 3
