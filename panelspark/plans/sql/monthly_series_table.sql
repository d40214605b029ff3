-- Each figure is rounded in whole cents to its last shown digit, halves to even.
SELECT period_label,
       row_number() OVER (ORDER BY period_start)::INT AS row_no,
       format('{}{:,}', qty_sign, steps[1]) AS qty_text,
       format('R$ {}{:,}.{:02d}', amount_sign, steps[2] // 100, steps[2] % 100) AS amount_text,
       format('{}{:,}.{}M', qty_sign, steps[3] // 10, steps[3] % 10) AS qty_millions,
       format('R$ {}{:,}.{:02d}Bi', amount_sign, steps[4] // 100, steps[4] % 100) AS amount_billions
FROM (
    SELECT *,
           if(qty_total < 0, '-', '') AS qty_sign,
           if(amount_total < 0, '-', '') AS amount_sign,
           abs(qty_total * 100)::BIGINT AS qty,
           abs(amount_total * 100)::BIGINT AS amount,
           [x[1] // x[2] + (2 * (x[1] % x[2]) + x[1] // x[2] % 2 > x[2])::INT
            FOR x IN [[qty, 100], [amount, 1], [qty, 10_000_000], [amount, 1_000_000_000]]] AS steps
    FROM month_totals
    WHERE year(period_start) IN (2025, 2026)
)
