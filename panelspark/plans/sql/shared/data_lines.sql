-- The lines after the header, with their labels.
SELECT *,
       fields[label_col] AS label,
       regexp_extract(label, '(?s)^(?:[0-9]{6})?[\s\v\x85\pZ]*(.*?)[\s\v\x85\pZ]*$', 1)
           AS label_name,
       lower(label_name) IS NOT DISTINCT FROM 'total' AS is_footer,
       balanced AND len(fields) = header_width AS is_sound
FROM file_lines
JOIN file_layouts USING (file_id)
WHERE line_no > 0
