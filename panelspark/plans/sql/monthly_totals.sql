SELECT *
FROM month_totals
