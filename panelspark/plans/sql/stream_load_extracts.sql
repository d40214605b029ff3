SELECT file_name AS source_file, file_id, count(*) AS fact_rows,
       sum(qty)::BIGINT AS qty, sum(amount)::DECIMAL(28, 2) AS amount
FROM file_cells
WHERE col_role = 'category' AND NOT is_footer AND NOT is_fractional
  AND file_id IN (
      SELECT max_by(file_id, (modified_at, file_id))
      FROM deliveries
      WHERE stamp IS NOT NULL AND len(lines) > 1
      GROUP BY file_name
  )
GROUP BY ALL
