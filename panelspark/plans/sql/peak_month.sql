SELECT coalesce(ref_year::VARCHAR, 'all') AS scope,
       first(period_start ORDER BY qty_total DESC, period_start) AS period_start,
       max(qty_total) AS qty_total
FROM (SELECT *, year(period_start) AS ref_year FROM month_totals)
GROUP BY ROLLUP (ref_year)
HAVING count(*) > 0
