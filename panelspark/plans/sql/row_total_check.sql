SELECT source_file, line_no, entity_label,
       total::DECIMAL(28, 2) AS supplied,
       coalesce(list_sum(numbers[2:]), 0)::DECIMAL(28, 2) AS cell_sum,
       (supplied - cell_sum)::DECIMAL(28, 2) AS difference,
       len(list_filter(
           bare, lambda text, n: n > 1 AND numbers[n] IS NULL AND text NOT IN ('', '-')
       ))::INT AS unreadable_cells
FROM staged_lines
WHERE difference <> 0
