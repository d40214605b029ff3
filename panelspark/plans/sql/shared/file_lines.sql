-- Every line of every delivery as fields; the header is line 0. Open quotes are closed first.
SELECT file_id, line_no,
       len(regexp_extract_all(line, '"')) % 2 = 0 AS balanced,
       [regexp_replace(replace(regexp_replace(field, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"'),
                       '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        FOR field
        IN regexp_extract_all(line || if(balanced, ';', '";'), '((?:[^;"]|"[^"]*")*);', 1)]
           AS fields
FROM (
    SELECT file_id, (generate_subscripts(lines, 1) - 1)::INT AS line_no, unnest(lines) AS line
    FROM deliveries
)
