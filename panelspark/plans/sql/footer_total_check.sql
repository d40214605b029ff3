SELECT file_name, col_no, header_name AS column_name,
       (max_by(coalesce(number, 0), line_no) FILTER (is_footer))::DECIMAL(28, 2) AS supplied,
       coalesce(sum(number) FILTER (NOT is_footer), 0)::DECIMAL(28, 2) AS line_sum,
       (supplied - line_sum)::DECIMAL(28, 2) AS difference
FROM file_cells
WHERE is_current
GROUP BY file_name, col_no, header_name
HAVING difference <> 0
