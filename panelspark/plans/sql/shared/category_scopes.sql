-- Every category's sums overall and per year.
SELECT coalesce(ref_year::VARCHAR, 'all') AS scope, category,
       sum(qty)::BIGINT AS qty, sum(amount)::DECIMAL(28, 2) AS amount
FROM category_months
GROUP BY category, ROLLUP (ref_year)
