WITH extracts AS (
    SELECT file_id, prefix_measure AS measure_name,
           sum(greatest(len(lines) - 1, 0)) OVER (PARTITION BY prefix_measure) AS all_rows
    FROM deliveries
    WHERE is_current AND prefix_measure IS NOT NULL
),
first_columns AS (
    SELECT file_id, header_name AS column_name, min(col_no) AS col_no
    FROM file_columns
    WHERE header_name <> ''
    GROUP BY ALL
)
SELECT measure_name, column_name,
       count(DISTINCT file_id) AS files,
       count(*) FILTER (fields[col_no] <> '') AS filled_rows,
       count(*) FILTER (fields[col_no] = '-') AS dash_rows,
       (max(all_rows) - filled_rows)::BIGINT AS null_rows
FROM extracts
JOIN first_columns USING (file_id)
LEFT JOIN data_lines USING (file_id)
GROUP BY measure_name, column_name
