SELECT ref_year,
       CASE grouping(state_name, area_code) WHEN 0 THEN 'area' WHEN 1 THEN 'state' ELSE 'nation' END
           AS grain,
       state_name, area_code,
       coalesce(sum(qty), 0)::BIGINT AS qty,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
       count(DISTINCT entity_code) FILTER (qty > 0) AS active_entities
FROM (
    SELECT ref_year, entity_code, qty, amount,
           coalesce(state_name, '?') AS state_name, coalesce(area_code, '?') AS area_code
    FROM detail_rows
    LEFT JOIN municipalities USING (entity_code)
    LEFT JOIN areas USING (area_code)
)
GROUP BY ref_year, ROLLUP (state_name, area_code)
