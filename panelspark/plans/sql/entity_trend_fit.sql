SELECT entity_code, count(*)::INT AS months,
       regr_slope(qty, t) AS slope, regr_intercept(qty, t) AS intercept,
       CASE WHEN count(DISTINCT qty) > 1 THEN regr_r2(qty, t) END AS r2
FROM (
    SELECT entity_code, 12 * (ref_year - 2024) + ref_month - 1 AS t, sum(qty) AS qty
    FROM place_months
    GROUP BY ALL
)
GROUP BY entity_code
HAVING months >= 3
