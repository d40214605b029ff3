SELECT file_name,
       row_number() OVER (ORDER BY file_name) AS load_order,
       (SELECT count(*) FROM extract_files other WHERE other.file_name = d.file_name) AS deliveries,
       file_id,
       strlen(csv_text) AS size_bytes,
       greatest(len(lines) - 1, 0) AS data_lines,
       name_measure AS measure_name, period_label, ref_year, ref_month,
       CASE WHEN stamp IS NULL THEN 'undated' WHEN len(lines) < 2 THEN 'empty' ELSE 'ready' END
           AS status
FROM deliveries d
WHERE is_current AND ends_with(file_name, '.csv')
