SELECT category, base_months, comp_months, is_complete,
       count(*) FILTER (NOT is_complete) OVER () AS excluded_categories
FROM category_years
