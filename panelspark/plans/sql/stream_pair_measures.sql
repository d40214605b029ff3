WITH sides AS (
    SELECT entity_code, period_start, measure_name,
           sum(total)::DECIMAL(28, 2) AS total, min(received_at) AS arrived
    FROM clean_lines
    WHERE entity_code IS NOT NULL
    GROUP BY ALL
)
SELECT entity_code, period_start, q.total AS qty, a.total AS amount,
       CASE WHEN qty IS NULL THEN 'awaiting_qty'
            WHEN amount IS NULL THEN 'awaiting_amount'
            ELSE 'paired' END AS status,
       CASE WHEN status = 'paired' THEN greatest(q.arrived, a.arrived) END AS paired_at,
       CASE WHEN qty > 0 THEN (amount * 100)::DOUBLE / (qty * 100) END AS ticket
FROM (SELECT * FROM sides WHERE measure_name = 'qtd_aprovada') q
FULL JOIN (SELECT * FROM sides WHERE measure_name = 'valor_aprovado') a
    USING (entity_code, period_start)
