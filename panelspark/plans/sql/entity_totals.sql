SELECT *
FROM name_sums
WHERE entity_name <> ''
