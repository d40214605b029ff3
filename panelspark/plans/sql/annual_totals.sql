SELECT year(period_start)::INT AS ref_year,
       (sum(total) FILTER (measure_name = 'qtd_aprovada'))::DECIMAL(28, 2) AS qty,
       (sum(total) FILTER (measure_name = 'valor_aprovado'))::DECIMAL(28, 2) AS amount,
       (count(DISTINCT period_start) FILTER (measure_name = 'qtd_aprovada'))::INT AS months,
       months = 12 AS full_year
FROM clean_lines
GROUP BY ref_year
