-- The staged lines with a valid period and a known measure that are no footers.
SELECT *
FROM staged_lines
WHERE period_start IS NOT NULL
  AND measure_name IN ('qtd_aprovada', 'valor_aprovado')
  AND lower(entity_name) IS DISTINCT FROM 'total'
