SELECT ref_year, ref_month, categories,
       sums[1] AS qty_01, sums[2] AS qty_02, sums[3] AS qty_03, sums[4] AS qty_04,
       sums[5] AS qty_05, sums[6] AS qty_06, sums[7] AS qty_07, sums[8] AS qty_08,
       sums[9] AS qty_09, sums[10] AS qty_10
FROM (
    SELECT ref_year, ref_month,
           list(category ORDER BY rank_no) AS categories, list(months.qty ORDER BY rank_no) AS sums
    FROM category_months months
    JOIN leading_categories USING (category)
    WHERE scope = 'all'
    GROUP BY ALL
)
