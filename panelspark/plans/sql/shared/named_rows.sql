-- Detail rows with a code and a name that is not blank, the name trimmed.
SELECT *
FROM (
    SELECT * REPLACE (
        regexp_replace(entity_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS entity_name
    )
    FROM detail_rows
)
WHERE entity_code IS NOT NULL AND entity_name <> ''
