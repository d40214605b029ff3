WITH files AS (
    SELECT file_name, count(*) AS times, min(modified_at)::DATE AS first_day,
           bool_or(is_current AND len(lines) > 1) AS filled
    FROM deliveries
    GROUP BY ALL
)
SELECT period_start, measure_name,
       count(*) AS expected,
       count(*) - count(times) AS missing,
       count(*) FILTER (NOT filled) AS emptied,
       count(*) FILTER (times > 1) AS redelivered,
       100 * (expected - missing - emptied) / expected AS covered_pct,
       avg(first_day - last_day(period_start)) AS mean_delay_days,
       max(first_day - last_day(period_start))::INT AS max_delay_days
FROM requests
LEFT JOIN files USING (file_name)
GROUP BY period_start, measure_name
