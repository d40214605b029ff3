-- Every staged line with its label split and its period and numbers read.
-- The first of its numbers is the supplied total; the others are those of its cells.
SELECT *,
       nullif(regexp_extract(entity_label, '^[0-9]{6}'), '') AS entity_code,
       regexp_extract(entity_label, '(?s)^(?:[0-9]{6})?[\s\v\x85\pZ]*(.*?)[\s\v\x85\pZ]*$', 1)
           AS entity_name,
       CASE WHEN regexp_full_match(period_label, '(0?[1-9]|1[0-2])/[0-9]{4}')
                 AND right(period_label, 4) >= '1900'
            THEN try_strptime(period_label, '%m/%Y')::DATE END AS period_start,
       [trim(regexp_replace(raw, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '"')
        FOR raw IN list_prepend(raw_total, [cell.raw_value FOR cell IN coalesce(cells, [])])]
           AS bare,
       [replace(nullif(regexp_extract(replace(text, '.', ''), '^[+-]?[0-9]{1,15}(,[0-9]+)?$'), ''),
                ',', '.')::DECIMAL(18, 2)
        FOR text IN bare] AS numbers,
       coalesce(numbers[1], 0) AS total
FROM wide_rows
