SELECT scope, band_no, band,
       count(*) FILTER (entity_name <> '' AND qty > low AND qty <= coalesce(high, qty)) AS entities,
       100 * entities / nullif(count(*) FILTER (entity_name <> ''), 0) AS pct
FROM (
    SELECT *,
           unnest([1, 2, 3, 4, 5, 6]) AS band_no,
           unnest(['< 1K', '1K–100K', '100K–1M', '1M–10M', '10M–100M', '> 100M']) AS band,
           unnest([0, 1_000, 100_000, 1_000_000, 10_000_000, 100_000_000]) AS low,
           unnest([1_000, 100_000, 1_000_000, 10_000_000, 100_000_000, NULL]) AS high
    FROM name_sums
)
GROUP BY scope, band_no, band
