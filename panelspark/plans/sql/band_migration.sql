WITH places AS (
    SELECT [0, 1_000, 100_000, 1_000_000, 10_000_000, 100_000_000] AS edges,
           coalesce(sum(qty) FILTER (ref_year = 2024), 0) AS base_qty,
           coalesce(sum(qty) FILTER (ref_year = 2025), 0) AS comp_qty
    FROM place_months
    WHERE ref_year IN (2024, 2025)
    GROUP BY entity_code
),
moves AS (
    SELECT len([edge FOR edge IN edges IF base_qty > edge])::INT AS base_band,
           len([edge FOR edge IN edges IF comp_qty > edge])::INT AS comp_band
    FROM places
)
SELECT base_band, comp_band, count(*) AS entities,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY base_band) AS pct
FROM moves
GROUP BY base_band, comp_band
