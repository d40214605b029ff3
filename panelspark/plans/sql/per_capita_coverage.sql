SELECT years.*, known.ref_year AS population_year, residents,
       qty / residents AS qty_per_capita, amount / residents AS amount_per_capita
FROM (
    SELECT entity_code, ref_year, sum(qty)::BIGINT AS qty, sum(amount)::DECIMAL(28, 2) AS amount
    FROM place_months
    GROUP BY ALL
) years
LEFT JOIN (SELECT * FROM population WHERE residents > 0) known
    ON known.entity_code = years.entity_code AND known.ref_year <= years.ref_year
QUALIFY 1 = row_number() OVER (
    PARTITION BY years.entity_code, years.ref_year
    ORDER BY known.ref_year DESC, published_on DESC NULLS LAST, residents DESC
)
