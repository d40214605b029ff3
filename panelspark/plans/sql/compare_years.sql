-- The text is rounded in whole tenths of a percent, halves to even.
WITH sums AS (
    SELECT measure_name,
           coalesce(sum(total) FILTER (year(period_start) = 2024), 0)::DECIMAL(28, 2) AS base_total,
           coalesce(sum(total) FILTER (year(period_start) = 2025), 0)::DECIMAL(28, 2) AS comp_total
    FROM (VALUES ('qtd_aprovada'), ('valor_aprovado')) measures (measure_name)
    LEFT JOIN clean_lines USING (measure_name)
    GROUP BY ALL
),
changes AS (
    SELECT *,
           100 * (comp_total - base_total) / nullif(base_total, 0) AS growth_pct,
           abs((comp_total - base_total) * 100)::HUGEINT * 1000 AS change,
           nullif(abs(base_total * 100)::HUGEINT, 0) AS base,
           change // base + (2 * (change % base) + change // base % 2 > base)::INT AS tenths
    FROM sums
)
SELECT measure_name, base_total, comp_total, growth_pct,
       CASE WHEN growth_pct < 0 THEN 'fall' WHEN growth_pct >= 0 THEN 'rise' END AS direction,
       if(growth_pct < 0, '-', '+') || tenths // 10 || '.' || tenths % 10 || '%' AS growth_text
FROM changes
