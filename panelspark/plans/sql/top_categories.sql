SELECT scope, rank_no, category, category[6:46] AS short_label, qty,
       100 * qty::DOUBLE / nullif(sum(qty) OVER (PARTITION BY scope), 0) AS pct
FROM leading_categories
