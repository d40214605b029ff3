SELECT area_code, category,
       avg(qty) FILTER (ref_month IN (12, 1)) AS year_end_mean,
       avg(qty) FILTER (ref_month NOT IN (12, 1)) AS other_mean,
       year_end_mean / nullif(other_mean, 0) AS season_ratio,
       max(qty) AS peak_qty,
       first(ref_year * 100 + ref_month ORDER BY qty DESC, ref_year, ref_month) AS peak_month
FROM (
    SELECT area_code, category, ref_year, ref_month, sum(qty)::BIGINT AS qty
    FROM place_months
    JOIN municipalities USING (entity_code)
    WHERE area_code IS NOT NULL
    GROUP BY ALL
)
GROUP BY area_code, category
