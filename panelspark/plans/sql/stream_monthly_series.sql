SELECT ref_year, ref_month, count(*) AS fact_rows,
       count(DISTINCT entity_code) FILTER (qty > 0) AS active_entities,
       sum(qty)::BIGINT AS qty, sum(amount)::DECIMAL(28, 2) AS amount
FROM detail_rows
GROUP BY ALL
