WITH monthly AS (
    SELECT entity_code, ref_year * 100 + ref_month AS month, entity_name
    FROM named_rows
    GROUP BY entity_code, month, entity_name
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entity_code, month ORDER BY count(*) DESC, entity_name
    )
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY entity_code ORDER BY month)
              - row_number() OVER (PARTITION BY entity_code, entity_name ORDER BY month) AS run
    FROM monthly
)
SELECT entity_code,
       row_number() OVER (PARTITION BY entity_code ORDER BY min(month))::INT AS version_no,
       entity_name, min(month) AS first_month, max(month) AS last_month,
       version_no = count(*) OVER (PARTITION BY entity_code) AS is_current
FROM runs
GROUP BY entity_code, entity_name, run
