SELECT entity_code,
       row_number() OVER ranking AS rank_no,
       qty,
       sum(qty) OVER ranking::BIGINT AS cumulative_qty,
       100 * qty::DOUBLE / sum(qty) OVER () AS pct,
       100 * cumulative_qty::DOUBLE / sum(qty) OVER () AS cumulative_pct
FROM (SELECT entity_code, sum(qty)::BIGINT AS qty FROM place_months GROUP BY ALL)
WHERE qty > 0
WINDOW ranking AS (ORDER BY qty DESC, entity_code)
