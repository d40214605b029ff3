WITH monthly AS (
    SELECT entity_code, period_start, sum(total) AS qty,
           bool_or(sum(total) > 0) OVER (PARTITION BY entity_code ORDER BY period_start) AS earlier,
           bool_or(sum(total) > 0) OVER (PARTITION BY entity_code ORDER BY period_start DESC)
               AS later
    FROM clean_lines
    WHERE measure_name = 'qtd_aprovada' AND entity_code IS NOT NULL
    GROUP BY entity_code, period_start
),
zero_months AS (
    SELECT *, year(period_start) * 12 + month(period_start)
              - row_number() OVER (PARTITION BY entity_code ORDER BY period_start) AS run
    FROM monthly
    WHERE qty = 0
)
SELECT entity_code, min(period_start) AS first_month, max(period_start) AS last_month,
       count(*)::INT AS months,
       bool_or(earlier) AS produced_before, bool_or(later) AS produced_after
FROM zero_months
GROUP BY entity_code, run
HAVING months >= 2
