-- Every header field of every delivery with its role.
SELECT file_id, col_no, header_name,
       CASE WHEN fits IS NOT NULL AND col_no = min(col_no) OVER (PARTITION BY file_id, fits)
                THEN fits
            WHEN header_name = '' THEN 'blank'
            WHEN header_name = 'Total' THEN 'total'
            ELSE 'category' END AS col_role
FROM (
    SELECT *, lower(header_name) AS name,
           CASE WHEN name = 'periodo' THEN 'period'
                WHEN name = 'conteudo' THEN 'measure'
                WHEN name LIKE '%munic%' AND NOT regexp_matches(name, 'cod|uf|ibge') THEN 'label'
                WHEN name LIKE '%cod%mun%' OR name LIKE '%ibge%' OR name = 'codigo' THEN 'code'
           END AS fits
    FROM (
        SELECT file_id, generate_subscripts(fields, 1)::INT AS col_no, unnest(fields) AS header_name
        FROM file_lines
        WHERE line_no = 0
    )
)
