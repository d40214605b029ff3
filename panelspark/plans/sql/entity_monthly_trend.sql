WITH sums AS (
    SELECT entity_code, (ref_year - 2024) * 12 + ref_month - 1 AS t, sum(qty) AS found
    FROM place_months
    WHERE t BETWEEN 0 AND 24
    GROUP BY ALL
),
series AS (
    SELECT entity_code, t, found IS NOT NULL AS reported, coalesce(found, 0)::BIGINT AS qty
    FROM (SELECT entity_code, unnest(range(25)) AS t FROM sums GROUP BY entity_code)
    LEFT JOIN sums USING (entity_code, t)
)
SELECT entity_code, (2024 + t // 12)::INT AS ref_year, (t % 12 + 1)::INT AS ref_month,
       reported, qty,
       100 * (qty - lag(qty) OVER place)::DOUBLE / nullif(lag(qty) OVER place, 0) AS mom_pct,
       100 * (qty - lag(qty, 12) OVER place)::DOUBLE / nullif(lag(qty, 12) OVER place, 0)
           AS yoy_pct,
       sum(qty) OVER (PARTITION BY entity_code, t // 12 ORDER BY t)::BIGINT AS ytd_qty,
       CASE WHEN t >= 11 THEN sum(qty) OVER (place ROWS 11 PRECEDING)::BIGINT END AS rolling_12_qty
FROM series
WINDOW place AS (PARTITION BY entity_code ORDER BY t)
