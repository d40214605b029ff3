WITH raw AS (
    SELECT measure_name, count(*) AS raw_rows
    FROM wide_rows
    WHERE measure_name IN ('qtd_aprovada', 'valor_aprovado')
    GROUP BY ALL
),
cell_counts AS (
    SELECT measure_name, count(DISTINCT category) AS kinds, count(*) - count(value_or_null) AS idle
    FROM clean_cells
    GROUP BY ALL
)
SELECT measure_name, raw_rows,
       count(line_no) AS clean_rows,
       coalesce(max(kinds), 0) AS categories,
       count(DISTINCT entity_name) AS entity_names,
       count(DISTINCT entity_code) AS entity_codes,
       count(line_no) - count(entity_name) AS null_names,
       count(line_no) - count(entity_code) AS null_codes,
       coalesce(max(idle), 0) AS idle_cells,
       [strftime(month, '%m/%Y') FOR month IN list_sort(list_distinct(list(DISTINCT period_start)))]
           AS periods
FROM raw
LEFT JOIN cell_counts USING (measure_name)
LEFT JOIN clean_lines USING (measure_name)
GROUP BY measure_name, raw_rows
