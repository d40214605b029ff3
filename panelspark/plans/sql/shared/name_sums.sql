-- The quantity per name, null and empty ones too, overall and per year.
SELECT coalesce(ref_year::VARCHAR, 'all') AS scope, entity_name, sum(total)::DECIMAL(28, 2) AS qty
FROM (SELECT *, year(period_start) AS ref_year FROM clean_lines)
WHERE measure_name = 'qtd_aprovada'
GROUP BY entity_name, ROLLUP (ref_year)
