WITH by_category AS (
    SELECT header_name AS name, coalesce(sum(number), 0)::DECIMAL(28, 2) AS qty
    FROM analysis_lines
    JOIN file_cells USING (file_id, line_no)
    WHERE measure_name = 'qtd_aprovada' AND col_role = 'category'
    GROUP BY ALL
),
first_ten AS (SELECT * FROM by_category ORDER BY qty DESC, name LIMIT 10),
first_entity AS (
    SELECT entity_name AS name, sum(total) AS qty
    FROM analysis_lines
    WHERE measure_name = 'qtd_aprovada' AND entity_name <> ''
    GROUP BY ALL
    ORDER BY qty DESC, name
    LIMIT 1
)
SELECT qty_total, amount_total, entities,
       (SELECT count(*) FROM by_category) AS categories,
       zero_row_pct, growth_pct,
       (SELECT first(name ORDER BY qty DESC, name) FROM first_ten) AS top_category,
       (SELECT max(qty) FROM first_ten) AS top_category_qty,
       (SELECT 100 * max(qty) / nullif(sum(qty), 0) FROM first_ten) AS top_category_pct,
       (SELECT name FROM first_entity) AS top_entity,
       100 * (SELECT qty FROM first_entity) / nullif(qty_total, 0) AS top_entity_pct
FROM analysis_figures
