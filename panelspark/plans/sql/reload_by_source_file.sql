WITH incoming AS (
    SELECT file_name FROM deliveries WHERE is_current AND stamp IS NOT NULL AND len(lines) > 1
),
history AS (
    SELECT source_file, qty, amount, true AS is_old, file_name IS NULL AS stays
    FROM production
    LEFT JOIN incoming ON file_name = source_file
    UNION ALL
    SELECT file_name, qty, amount, false, true
    FROM file_cells
    WHERE is_current AND stamp IS NOT NULL
      AND col_role = 'category' AND NOT is_footer AND NOT is_fractional
)
SELECT source_file,
       CASE WHEN NOT bool_or(is_old) THEN 'inserted'
            WHEN bool_and(stays) THEN 'kept'
            ELSE 'replaced' END AS action,
       count(*) FILTER (is_old) AS rows_before,
       count(*) FILTER (stays) AS rows_after,
       (sum(qty) FILTER (stays))::BIGINT AS qty,
       (sum(amount) FILTER (stays))::DECIMAL(28, 2) AS amount
FROM history
GROUP BY source_file
