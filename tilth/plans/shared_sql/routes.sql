-- uses: templates
SELECT workbook_id, text AS variable, sheet_pos, sheet, min(col_no) AS col_no,
       count(*) OVER (PARTITION BY workbook_id, text) AS n_sheets
FROM templates WHERE row_no = 4 AND text IS NOT NULL
GROUP BY workbook_id, text, sheet_pos, sheet
QUALIFY row_number() OVER (PARTITION BY workbook_id, text ORDER BY sheet_pos DESC, sheet DESC) = 1
