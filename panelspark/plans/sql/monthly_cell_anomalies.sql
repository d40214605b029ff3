-- Odd steps take off the place's median, even steps the month's.
WITH RECURSIVE polished AS (
    SELECT category, entity_code, ref_year, ref_month, qty, ln(qty) AS residual, 0 AS step
    FROM place_months
    WHERE qty > 0
    UNION ALL
    SELECT category, entity_code, ref_year, ref_month, qty,
           residual - if(step % 2 = 0,
                         median(residual) OVER (PARTITION BY category, entity_code),
                         median(residual) OVER (PARTITION BY category, ref_year, ref_month)),
           step + 1
    FROM polished
    WHERE step < 8
)
SELECT * EXCLUDE (step),
       qty / exp(residual) AS expected_qty,
       if(residual > 0, 'high', 'low') AS side
FROM polished
WHERE step = 8 AND abs(residual) > 1.5
