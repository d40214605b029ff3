WITH files AS (
    SELECT file_id, file_name,
           CASE WHEN stamp IS NULL THEN 'undated'
                WHEN ref_month NOT BETWEEN 1 AND 12 THEN 'bad_month'
                WHEN name_measure = 'desconhecido' THEN 'unknown_measure'
                WHEN len(lines) < 2 THEN 'empty'
                WHEN label_col IS NULL THEN 'no_label_column'
                ELSE 'loaded' END AS status
    FROM deliveries
    LEFT JOIN file_layouts USING (file_id)
    WHERE is_current AND ends_with(file_name, '.csv')
),
line_counts AS (
    SELECT file_id, 'loaded' AS status, count(*) FILTER (NOT is_sound) AS bad_lines
    FROM data_lines
    GROUP BY ALL
),
cell_counts AS (
    SELECT file_id, 'loaded' AS status,
           count(*) FILTER (is_bad) AS bad_cells,
           count(*) FILTER (NOT is_bad) AS rows_loaded,
           sum(number) FILTER (NOT is_bad) AS value_sum
    FROM (
        SELECT *, is_fractional OR (number IS NULL AND raw NOT IN ('', '-')) AS is_bad
        FROM file_cells
    )
    WHERE is_sound AND NOT is_footer AND col_role = 'category'
    GROUP BY ALL
)
SELECT file_name, status,
       coalesce(bad_lines, 0) AS bad_lines,
       coalesce(bad_cells, 0) AS bad_cells,
       coalesce(rows_loaded, 0) AS rows_loaded,
       coalesce(value_sum, 0)::DECIMAL(28, 2) AS value_sum
FROM files
LEFT JOIN line_counts USING (file_id, status)
LEFT JOIN cell_counts USING (file_id, status)
