-- Every delivery with its non-blank lines and what its name says.
SELECT *,
       row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, file_id DESC) = 1
           AS is_current,
       [line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n')
        IF regexp_matches(line, '[^\s\v\x85\pZ]')] AS lines,
       CASE WHEN contains(lower(file_name), 'qtd') THEN 'qtd_aprovada'
            WHEN contains(lower(file_name), 'valor') THEN 'valor_aprovado'
            ELSE 'desconhecido' END AS name_measure,
       nullif(regexp_extract(file_name, '(?s)^amb_(qtd_aprovada|valor_aprovado)_.*\.csv$', 1), '')
           AS prefix_measure,
       nullif(regexp_extract(file_name, '([0-9]{6})\.csv$', 1), '') AS stamp,
       stamp[1:2] || '/' || stamp[3:6] AS period_label,
       stamp[3:6]::INT AS ref_year,
       stamp[1:2]::INT AS ref_month
FROM extract_files
