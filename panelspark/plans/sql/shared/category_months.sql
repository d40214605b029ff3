-- Every category in every month that has detail rows, 0 where it has none.
SELECT category, ref_year, ref_month,
       coalesce(sum(qty), 0)::BIGINT AS qty, coalesce(sum(amount), 0) AS amount
FROM (
    SELECT category,
           unnest((SELECT list(DISTINCT struct_pack(ref_year, ref_month)) FROM detail_rows),
                  recursive := true)
    FROM (SELECT DISTINCT category FROM detail_rows)
)
LEFT JOIN detail_rows USING (category, ref_year, ref_month)
GROUP BY ALL
