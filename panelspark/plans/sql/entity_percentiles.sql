SELECT scope,
       unnest([25, 50, 75, 90, 99]) AS pctl,
       unnest(quantile_cont(qty::DOUBLE, [0.25, 0.5, 0.75, 0.9, 0.99])) AS qty
FROM name_sums
WHERE entity_name <> '' AND qty > 0
GROUP BY scope
