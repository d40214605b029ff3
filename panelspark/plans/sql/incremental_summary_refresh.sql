SELECT ref_year, ref_month, category,
       count(*) AS fact_rows, count(DISTINCT entity_name) AS entities,
       sum(qty)::BIGINT AS qty, sum(amount)::DECIMAL(28, 2) AS amount,
       CASE count(*) FILTER (loaded_at >= TIMESTAMP '2025-07-01')
            WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
FROM detail_rows
GROUP BY ref_year, ref_month, category
