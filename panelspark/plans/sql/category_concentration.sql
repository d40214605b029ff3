SELECT ref_year, category, count(*) AS entities, sum(qty)::BIGINT AS qty,
       max(pct) AS top_pct, sum(pct * pct) AS hhi,
       sum(running_qty - qty::HUGEINT * rank_no) / (count(*) * sum(qty)) AS gini,
       (min(rank_no) FILTER (2 * running_qty >= market_qty))::BIGINT AS entities_for_half
FROM (
    SELECT *, 100 * qty::DOUBLE / market_qty AS pct,
           sum(qty) OVER (PARTITION BY ref_year, category ORDER BY rank_no) AS running_qty
    FROM ranked_places
)
GROUP BY ref_year, category
