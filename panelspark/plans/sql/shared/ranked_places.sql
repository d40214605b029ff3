-- The producing places of each year and category, by quantity.
SELECT *,
       row_number() OVER (market ORDER BY qty DESC, entity_code)::INT AS rank_no,
       sum(qty) OVER market AS market_qty
FROM (
    SELECT ref_year, category, entity_code, sum(qty)::BIGINT AS qty FROM place_months GROUP BY ALL
)
WHERE qty > 0
WINDOW market AS (PARTITION BY ref_year, category)
