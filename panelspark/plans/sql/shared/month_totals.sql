-- The supplied totals of the months that have both measures.
SELECT period_start,
       strftime(period_start, '%m/%Y') AS period_label,
       (sum(total) FILTER (measure_name = 'qtd_aprovada'))::DECIMAL(28, 2) AS qty_total,
       (sum(total) FILTER (measure_name = 'valor_aprovado'))::DECIMAL(28, 2) AS amount_total
FROM clean_lines
GROUP BY period_start
HAVING count(DISTINCT measure_name) = 2
