SELECT category, ref_year, ref_month, qty,
       qty / nullif(avg(qty) OVER (PARTITION BY category), 0) AS season_index
FROM category_months
WHERE category IN (SELECT category FROM leading_categories WHERE scope = 'all')
