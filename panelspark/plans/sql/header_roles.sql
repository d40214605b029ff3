SELECT *,
       col_no IS NOT DISTINCT FROM
           min(col_no) FILTER (lower(header_name) LIKE '%unic%') OVER (PARTITION BY file_id)
           AS analysis_label
FROM file_columns
