-- Sums per place code, category and month, 0 where idle.
SELECT entity_code, category, ref_year, ref_month,
       coalesce(sum(qty), 0)::BIGINT AS qty, coalesce(sum(amount), 0) AS amount
FROM detail_rows
WHERE entity_code IS NOT NULL
GROUP BY ALL
