WITH kept_cells AS (
    SELECT file_id, line_no, qty, amount
    FROM file_cells
    WHERE col_role = 'category' AND NOT is_footer AND NOT is_fractional
),
offered AS (
    SELECT file_name AS source_file, count(line_no) AS file_rows,
           (coalesce(sum(qty), 0) + coalesce(sum(amount), 0))::DECIMAL(28, 2) AS file_sum
    FROM deliveries
    LEFT JOIN kept_cells USING (file_id)
    WHERE is_current AND stamp IS NOT NULL AND len(lines) > 1
    GROUP BY ALL
),
held AS (
    SELECT source_file, count(*) AS cells, coalesce(sum(qty), 0) + coalesce(sum(amount), 0) AS total
    FROM production
    WHERE source_file IS NOT NULL
      AND category <> 'Total' AND lower(entity_name) IS DISTINCT FROM 'total'
    GROUP BY ALL
)
SELECT source_file, file_rows, file_sum,
       coalesce(cells, 0) AS stored_rows,
       coalesce(total, 0)::DECIMAL(28, 2) AS stored_sum,
       CASE WHEN file_rows IS NULL THEN 'no_file'
            WHEN file_rows = stored_rows AND file_sum = stored_sum THEN 'matches'
            WHEN cells IS NULL THEN 'not_loaded'
            ELSE 'differs' END AS finding
FROM offered
FULL JOIN held USING (source_file)
