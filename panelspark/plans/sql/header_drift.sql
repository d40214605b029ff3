WITH pairs AS (
    SELECT file_id, file_name,
           lag(file_id) OVER series AS previous_id, lag(file_name) OVER series AS previous_file
    FROM deliveries
    WHERE is_current AND len(lines) > 0 AND ref_month BETWEEN 1 AND 12
    WINDOW series AS (PARTITION BY left(file_name, -10) ORDER BY ref_year, ref_month)
    QUALIFY previous_id IS NOT NULL
),
sides AS (
    SELECT file_name, previous_file, file_id, 'added' AS kind FROM pairs
    UNION ALL
    SELECT file_name, previous_file, previous_id, 'dropped' FROM pairs
)
SELECT file_name, header_name AS category, previous_file, min(kind) AS change_kind
FROM sides
JOIN file_columns USING (file_id)
WHERE col_role = 'category'
GROUP BY ALL
HAVING count(DISTINCT kind) = 1
