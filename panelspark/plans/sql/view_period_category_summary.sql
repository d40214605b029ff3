-- Means are rounded in whole cents, halves away from zero.
SELECT * EXCLUDE (qty_rows, amount_rows, cents),
       (sign(qty) * ((abs(qty)::HUGEINT * 200 + qty_rows) // (2 * qty_rows)))::DECIMAL(26, 0) * .01
           AS avg_qty,
       (sign(cents) * ((abs(cents) * 2 + amount_rows) // (2 * amount_rows)))::DECIMAL(26, 0) * .01
           AS avg_amount
FROM (
    SELECT period_label, ref_year, ref_month, category, count(DISTINCT entity_name) AS entities,
           sum(qty)::BIGINT AS qty, sum(amount)::DECIMAL(28, 2) AS amount,
           count(qty) AS qty_rows, count(amount) AS amount_rows,
           (sum(amount) * 100)::HUGEINT AS cents
    FROM production
    GROUP BY ALL
)
