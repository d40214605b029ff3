-- The cells of the clean lines that have a category.
SELECT *
FROM (
    SELECT source_file, line_no, measure_name, period_start, entity_code, entity_name,
           unnest(cells).category AS category, unnest(numbers[2:]) AS value_or_null
    FROM clean_lines
)
WHERE category IS NOT NULL
