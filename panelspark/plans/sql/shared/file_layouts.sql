-- Where each delivery has its first column of each role.
SELECT file_id,
       count(*)::INT AS header_width,
       min(col_no) FILTER (col_role = 'period') AS period_col,
       min(col_no) FILTER (col_role = 'label') AS label_col,
       min(col_no) FILTER (col_role = 'code') AS code_col,
       min(col_no) FILTER (col_role = 'total') AS total_col
FROM file_columns
GROUP BY file_id
