WITH pairs AS (
    SELECT category, entity_code,
           coalesce(sum(qty) FILTER (ref_year = 2024), 0)::BIGINT AS base_qty,
           coalesce(sum(qty) FILTER (ref_year = 2025), 0)::BIGINT AS comp_qty
    FROM place_months
    GROUP BY ALL
)
SELECT pairs.*,
       100 * (comp_qty - base_qty)::DOUBLE / base_qty AS growth_pct,
       100 * (base_qty - comp_qty)::DOUBLE / sum(base_qty - comp_qty) OVER (PARTITION BY category)
           AS loss_pct,
       category_fell
FROM pairs
JOIN (SELECT category, sum(comp_qty) < sum(base_qty) AS category_fell FROM pairs GROUP BY ALL)
    USING (category)
WHERE base_qty > 0 AND comp_qty < base_qty
