WITH pairs AS (
    SELECT category, entity_code, sum(qty)::BIGINT AS qty,
           (sum(amount) * 100)::DOUBLE / (sum(qty) * 100) AS ticket
    FROM place_months
    WHERE qty > 0 AND amount > 0
    GROUP BY ALL
),
quartiles AS (
    SELECT category, quantile_cont(ticket, [0.25, 0.5, 0.75]) AS q
    FROM pairs
    GROUP BY category
    HAVING count(*) >= 5
)
SELECT pairs.*, q[2] AS median_ticket,
       CASE WHEN ticket < q[1] - 1.5 * (q[3] - q[1]) THEN 'low'
            WHEN ticket > q[3] + 1.5 * (q[3] - q[1]) THEN 'high' END AS side
FROM pairs
JOIN quartiles USING (category)
WHERE side IS NOT NULL
