-- Every cell of every delivery, with its number as a load would store it.
SELECT * EXCLUDE (csv_text, lines),
       fields[col_no] AS raw,
       replace(nullif(regexp_extract(replace(trim(raw, '"'), '.', ''),
                                     '^[+-]?[0-9]{1,15}(,[0-9]+)?$'), ''),
               ',', '.')::DECIMAL(18, 2) AS number,
       name_measure = 'qtd_aprovada' AND coalesce(number % 1 <> 0, false) AS is_fractional,
       CASE WHEN name_measure = 'qtd_aprovada' THEN number::BIGINT END AS qty,
       CASE WHEN name_measure = 'valor_aprovado' THEN number END AS amount
FROM data_lines
JOIN file_columns USING (file_id)
JOIN deliveries USING (file_id)
WHERE col_role IN ('category', 'total')
