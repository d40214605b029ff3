SELECT scope, count(*) AS entities, min(qty) AS min_qty, p25, p50, p75,
       max(qty) AS max_qty, avg(qty) AS mean_qty,
       min(qty) FILTER (inside) AS low_whisker,
       max(qty) FILTER (inside) AS high_whisker,
       count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *,
           quantile_cont(qty, 0.25) OVER (PARTITION BY scope) AS p25,
           quantile_cont(qty, 0.5) OVER (PARTITION BY scope) AS p50,
           quantile_cont(qty, 0.75) OVER (PARTITION BY scope) AS p75,
           qty BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25) AS inside
    FROM (SELECT scope, qty::DOUBLE AS qty FROM name_sums WHERE entity_name <> '' AND qty > 0)
)
GROUP BY ALL
