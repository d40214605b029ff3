SELECT source_file, line_no, period_label, measure_name, entity_label,
       len(cells)::INT AS cell_count, raw_total
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM wide_rows)
