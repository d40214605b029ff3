SELECT *,
       strftime(period_start, '%m/%Y') AS period_label,
       strftime(period_start, 'qabr%y%m.dbf') AS archive_key,
       ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez']
           [month(period_start)] || '/' || year(period_start) || ' [' || measure_name || ']'
           AS request_label
FROM requests
WHERE file_name NOT IN (SELECT file_name FROM extract_files)
