SELECT CASE WHEN grouping(period_label) = 0 THEN 'period'
            WHEN grouping(source_file) = 0 THEN 'file'
            ELSE 'all' END AS grain,
       coalesce(period_label, source_file) AS label,
       count(*) AS fact_rows,
       format('{:t.}', count(*)) AS fact_rows_text
FROM production
GROUP BY GROUPING SETS ((), (period_label), (source_file))
