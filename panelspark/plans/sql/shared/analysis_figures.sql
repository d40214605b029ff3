-- The headline figures of the analysed lines.
SELECT coalesce(sum(total) FILTER (is_qty), 0)::DECIMAL(28, 2) AS qty_total,
       coalesce(sum(total) FILTER (NOT is_qty), 0)::DECIMAL(28, 2) AS amount_total,
       count(DISTINCT entity_name) FILTER (is_qty) AS entities,
       100 * avg((total = 0)::INT) FILTER (is_qty) AS zero_row_pct,
       coalesce(sum(total) FILTER (is_qty AND year(period_start) = 2024), 0) AS base,
       coalesce(sum(total) FILTER (is_qty AND year(period_start) = 2025), 0) AS compared,
       100 * (compared - base) / nullif(base, 0) AS growth_pct
FROM (SELECT *, measure_name = 'qtd_aprovada' AS is_qty FROM analysis_lines)
