WITH RECURSIVE names AS (SELECT DISTINCT entity_code, lower(entity_name) AS name FROM named_rows),
reached (entity_code, other) AS (
    SELECT DISTINCT entity_code, entity_code FROM place_months
    UNION
    SELECT reached.entity_code, far.entity_code
    FROM reached
    JOIN names near ON near.entity_code = reached.other
    JOIN names far USING (name)
)
SELECT entity_code, min(other) AS group_code, count(*) AS group_size
FROM reached
GROUP BY entity_code
