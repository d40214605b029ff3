SELECT category, base_qty, comp_qty, growth_pct, direction,
       row_number() OVER (ORDER BY growth_pct, category)::INT AS rank_no
FROM category_years
WHERE base_qty <> 0
