SELECT period_label, ref_year, ref_month, count(DISTINCT entity_name) AS entities,
       sum(qty)::BIGINT AS qty, sum(amount)::DECIMAL(28, 2) AS amount
FROM production
GROUP BY ALL
