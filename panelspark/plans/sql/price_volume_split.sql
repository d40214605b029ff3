SELECT entity_code, count(*)::INT AS categories,
       sum(old_amount)::DECIMAL(28, 2) AS base_amount,
       sum(new_amount)::DECIMAL(28, 2) AS comp_amount,
       sum(new_qty * old_amount::DOUBLE / old_qty) AS amount_at_base_prices,
       amount_at_base_prices / base_amount AS volume_index,
       comp_amount / amount_at_base_prices AS price_index
FROM (
    SELECT entity_code, category,
           sum(qty) FILTER (ref_year = 2024) AS old_qty,
           sum(qty) FILTER (ref_year = 2025) AS new_qty,
           sum(amount) FILTER (ref_year = 2024) AS old_amount,
           sum(amount) FILTER (ref_year = 2025) AS new_amount
    FROM place_months
    GROUP BY ALL
)
WHERE old_qty > 0 AND new_qty > 0 AND old_amount > 0 AND new_amount > 0
GROUP BY entity_code
