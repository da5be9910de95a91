-- uses: glossary, named_cells
WITH entries AS (
    SELECT *, max(text) FILTER (name = 'Variable_Name') OVER (PARTITION BY workbook_id, sheet_pos, row_no)
                  AS variable_name
    FROM named_cells WHERE sheet = 'Glossary'
), definitions AS (
    SELECT workbook_id, variable_name,
           first(text ORDER BY sheet_pos, row_no) FILTER (name = 'Code_Query') AS code_query,
           first(text ORDER BY sheet_pos, row_no) FILTER (name = 'Description') AS description
    FROM entries GROUP BY workbook_id, variable_name
)
SELECT workbook_id, sheet_pos, sheet, col_no, variable_name, code_query, description, unit_or_type
FROM glossary LEFT JOIN definitions USING (workbook_id, variable_name)
