SELECT *,
       CASE WHEN qty IS NULL AND amount IS NULL THEN 'idle'
            WHEN qty IS NULL THEN 'amount_only'
            WHEN amount IS NULL THEN 'qty_only'
            ELSE 'both' END AS pairing,
       CASE WHEN qty > 0 THEN (amount * 100)::DOUBLE / (qty::DOUBLE * 100) END AS ticket
FROM (
    SELECT ref_year, ref_month, entity_code, entity_name, category,
           sum(qty)::BIGINT AS qty, sum(amount)::DECIMAL(28, 2) AS amount
    FROM detail_rows
    GROUP BY ALL
)
