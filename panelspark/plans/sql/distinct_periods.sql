SELECT period_start,
       strftime(period_start, '%m/%Y') AS period_label,
       year(period_start)::INT AS ref_year,
       bool_or(measure_name = 'qtd_aprovada') AS has_qty,
       bool_or(measure_name = 'valor_aprovado') AS has_amount,
       sum(has_qty::INT) OVER (PARTITION BY year(period_start)) = 12 AS full_year
FROM clean_lines
GROUP BY period_start
