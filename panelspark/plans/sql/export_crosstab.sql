WITH places AS (
    SELECT ref_year, ref_month, entity_code, coalesce(max(entity_name), '') AS name
    FROM detail_rows
    WHERE entity_code IS NOT NULL
    GROUP BY ALL
),
figures AS (
    SELECT ref_year, ref_month, entity_code, name,
           list_append(list(coalesce(qty, 0)::HUGEINT ORDER BY category), sum(qty)) AS units,
           list_append(list(coalesce(amount * 100, 0)::HUGEINT ORDER BY category),
                       sum(amount * 100)::HUGEINT) AS cents
    FROM places
    JOIN (SELECT DISTINCT ref_year, ref_month, category FROM place_months)
        USING (ref_year, ref_month)
    LEFT JOIN place_months USING (ref_year, ref_month, entity_code, category)
    GROUP BY ALL
),
texts AS (
    SELECT *, 'qtd_aprovada' AS measure_name,
           [if(n = 0, '-', format('{:t.}', n::BIGINT)) FOR n IN units] AS cells
    FROM figures
    UNION ALL
    SELECT *, 'valor_aprovado',
           [if(n = 0, '-', format('{}{:t.},{:02d}', if(n < 0, '-', ''),
                                  (abs(n) // 100)::BIGINT, (abs(n) % 100)::INT)) FOR n IN cents]
    FROM figures
)
SELECT ref_year, ref_month, measure_name, entity_code,
       format('{:02d}/{:04d};{};"{}";{}', ref_month, ref_year, measure_name,
              replace(entity_code || ' ' || name, '"', '""'),
              array_to_string(cells, ';')) AS csv_line
FROM texts
