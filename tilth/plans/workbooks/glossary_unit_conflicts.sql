-- uses: glossary
SELECT variable_name, unit_or_type, count(*) AS n_columns, count(DISTINCT workbook_id) AS n_workbooks,
       min(workbook_id) AS first_workbook,
       row_number() OVER (PARTITION BY variable_name ORDER BY count(*) DESC, unit_or_type) = 1 AS usual
FROM glossary WHERE variable_name IS NOT NULL AND unit_or_type IS NOT NULL
GROUP BY variable_name, unit_or_type
QUALIFY count(*) OVER (PARTITION BY variable_name) > 1
