SELECT entity_name, entity_code,
       count(*) OVER (PARTITION BY entity_name) AS codes,
       qty,
       sum(qty) OVER (PARTITION BY entity_name)::BIGINT AS name_qty,
       100 * qty::DOUBLE / nullif(name_qty, 0) AS pct
FROM (
    SELECT entity_name, entity_code, coalesce(sum(qty), 0)::BIGINT AS qty
    FROM named_rows
    GROUP BY ALL
)
QUALIFY codes > 1
