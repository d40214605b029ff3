WITH pairs AS (
    SELECT file_id, file_name,
           lag(file_id) OVER (PARTITION BY file_name ORDER BY modified_at, file_id)
               AS previous_file_id
    FROM deliveries
    WHERE len(lines) > 1
    QUALIFY previous_file_id IS NOT NULL
),
sums AS (
    SELECT file_id AS id, coalesce(label, '') AS entity_label, header_name AS category,
           sum(number) AS value
    FROM file_cells
    WHERE col_role = 'category' AND NOT is_footer
    GROUP BY ALL
)
SELECT file_id, entity_label, category, file_name, previous_file_id,
       coalesce(earlier.value, 0)::DECIMAL(28, 2) AS old_value,
       coalesce(later.value, 0)::DECIMAL(28, 2) AS new_value
FROM (SELECT * FROM pairs JOIN sums ON id = previous_file_id) earlier
FULL JOIN (SELECT * FROM pairs JOIN sums ON id = file_id) later
    USING (file_id, entity_label, category, file_name, previous_file_id)
WHERE old_value <> new_value
