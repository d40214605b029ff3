-- Every category's quantity and active months in the two compared years.
SELECT category,
       coalesce(sum(qty) FILTER (ref_year = 2024), 0)::BIGINT AS base_qty,
       coalesce(sum(qty) FILTER (ref_year = 2025), 0)::BIGINT AS comp_qty,
       100 * (comp_qty - base_qty)::DOUBLE / nullif(base_qty, 0) AS growth_pct,
       if(growth_pct < 0, 'fall', 'rise') AS direction,
       (count(*) FILTER (ref_year = 2024 AND qty > 0))::INT AS base_months,
       (count(*) FILTER (ref_year = 2025 AND qty > 0))::INT AS comp_months,
       base_months = 12 AND comp_months = 12 AS is_complete
FROM category_months
GROUP BY category
