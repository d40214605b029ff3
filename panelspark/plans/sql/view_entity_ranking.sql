SELECT entity_name, entity_code, count(DISTINCT period_label) AS periods,
       sum(qty)::BIGINT AS qty, sum(amount)::DECIMAL(28, 2) AS amount,
       rank() OVER (ORDER BY sum(qty) DESC) AS qty_rank
FROM production
WHERE qty > 0
GROUP BY entity_name, entity_code
