WITH header AS (
    SELECT workbook_id, sheet_pos, sheet, text AS name, min(col_no) AS col_no
    FROM workbook_cells WHERE sheet = 'Dictionary' AND row_no = 1 AND text IS NOT NULL GROUP BY ALL
), entries AS (
    SELECT *, max(text) FILTER (name = 'Variable_Name') OVER (PARTITION BY workbook_id, sheet_pos, row_no)
                  AS variable_name
    FROM workbook_cells JOIN header USING (workbook_id, sheet_pos, sheet, col_no)
    WHERE row_no > 1 AND text IS NOT NULL
)
SELECT variable_name,
       first(text ORDER BY workbook_id, sheet_pos, row_no) FILTER (name = 'Code_Query') AS code_query,
       first(text ORDER BY workbook_id, sheet_pos, row_no) FILTER (name = 'Description') AS description
FROM entries WHERE variable_name IS NOT NULL
GROUP BY variable_name
