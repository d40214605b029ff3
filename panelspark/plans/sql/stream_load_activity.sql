SELECT loaded_at::DATE AS load_day, count(*) AS fact_rows, count(DISTINCT source_file) AS files,
       count(*) FILTER (lag > 2) AS late_rows, max(lag)::INT AS max_lag
FROM (
    SELECT *, 12 * (year(loaded_at) - ref_year) + month(loaded_at) - ref_month AS lag
    FROM production
)
WHERE loaded_at IS NOT NULL
GROUP BY ALL
