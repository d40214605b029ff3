-- The file expected of every area, month and measure.
SELECT 'amb_' || measure_name || '_' || area_code || strftime(period_start, '_%m%Y.csv')
           AS file_name,
       area_code, measure_name, period_start
FROM (
    SELECT *, unnest(['qtd_aprovada', 'valor_aprovado']) AS measure_name
    FROM (
        SELECT area_code,
               unnest(generate_series(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE
                   AS period_start
        FROM areas
    )
)
