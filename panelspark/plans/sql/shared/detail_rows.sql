-- The facts that can be added up: no margins, and months 1 to 12.
SELECT *
FROM production
WHERE ref_month BETWEEN 1 AND 12
  AND category <> 'Total'
  AND lower(entity_name) IS DISTINCT FROM 'total'
