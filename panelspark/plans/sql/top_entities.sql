SELECT scope,
       row_number() OVER (PARTITION BY scope ORDER BY qty DESC, entity_name)::INT AS rank_no,
       entity_name, left(entity_name, 30) AS short_name, qty,
       100 * qty / nullif(grand_total, 0) AS pct
FROM (SELECT *, sum(qty) OVER (PARTITION BY scope) AS grand_total FROM name_sums)
WHERE entity_name <> ''
QUALIFY rank_no <= 15
