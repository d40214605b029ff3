SELECT source_file, line_no, measure_name, period_start, entity_code, entity_name, total,
       coalesce(sum(number), 0)::DECIMAL(28, 2) AS cell_sum,
       (count(*) FILTER (number > 0))::INT AS active_cells
FROM analysis_lines
LEFT JOIN (SELECT file_id, line_no, number FROM file_cells WHERE col_role = 'category')
    USING (file_id, line_no)
GROUP BY ALL
