WITH ranking AS (
    SELECT category, row_number() OVER (ORDER BY growth_pct, category)::INT AS rank_no,
           category[6:38] AS short_label, growth_pct, direction
    FROM category_years
    WHERE is_complete
)
(SELECT 'low' AS side, * FROM ranking ORDER BY rank_no LIMIT 8)
UNION ALL
(SELECT 'high', * FROM ranking ORDER BY rank_no DESC LIMIT 8)
