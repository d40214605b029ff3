SELECT qty_total, amount_total,
       qty_total / 25 AS qty_per_month,
       amount_total / nullif(qty_total, 0) AS avg_ticket,
       entities, zero_row_pct, growth_pct
FROM analysis_figures
