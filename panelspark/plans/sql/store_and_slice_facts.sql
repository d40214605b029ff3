SELECT * EXCLUDE (loaded_at) REPLACE (coalesce(source_name, 'AMB') AS source_name)
FROM production
WHERE ref_year = 2025 AND ref_month BETWEEN 1 AND 12
