SELECT source_file, count(DISTINCT loaded_at) AS loads, count(*) AS fact_rows,
       count(*) FILTER (surplus) AS surplus_rows,
       coalesce(sum(qty) FILTER (surplus), 0)::BIGINT AS surplus_qty,
       coalesce(sum(amount) FILTER (surplus), 0)::DECIMAL(28, 2) AS surplus_amount
FROM (
    SELECT *,
           loaded_at > min(loaded_at) OVER (
               PARTITION BY source_file, entity_code, entity_name, category, qty, amount
           ) AS surplus
    FROM production
    WHERE source_file IS NOT NULL AND loaded_at IS NOT NULL
)
GROUP BY source_file
HAVING loads > 1
