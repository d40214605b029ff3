SELECT *, coalesce(value_or_null, 0)::DECIMAL(18, 2) AS value_or_zero
FROM clean_cells
