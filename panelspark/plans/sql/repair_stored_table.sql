SELECT fact_id,
       CASE WHEN category = 'Total' OR lower(entity_name) = 'total' THEN 'deleted'
            WHEN entity_code IS NULL AND regexp_matches(entity_name, '^[0-9]{6}') THEN 'split'
       END AS action,
       entity_name AS old_name,
       CASE WHEN action = 'split' THEN entity_name[:6] END AS new_code,
       CASE WHEN action = 'split'
            THEN regexp_replace(entity_name[7:], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
       END AS new_name
FROM production
WHERE action IS NOT NULL
