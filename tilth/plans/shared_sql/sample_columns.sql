WITH mapping AS (
    SELECT workbook_id, s.text AS source_name, t.text AS target
    FROM workbook_cells s JOIN workbook_cells t USING (workbook_id, sheet_pos, sheet, row_no)
    WHERE sheet = 'variables' AND row_no >= 2 AND s.col_no = 2 AND t.col_no = 1
        AND s.text IS NOT NULL AND t.text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workbook_id, s.text ORDER BY sheet_pos DESC, row_no DESC) = 1
), header AS (
    SELECT workbook_id, sheet_pos, col_no, text AS source_name
    FROM workbook_cells WHERE sheet = 'Samples' AND row_no = 1 AND text IS NOT NULL
)
SELECT workbook_id, sheet_pos, col_no, source_name, coalesce(target, source_name) AS name
FROM header LEFT JOIN mapping USING (workbook_id, source_name)
