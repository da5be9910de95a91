-- uses: templates
WITH filled AS (
    SELECT * FROM templates WHERE text IS NOT NULL
    QUALIFY max(row_no) OVER (PARTITION BY workbook_id, sheet_pos, sheet) >= 4
)
SELECT workbook_id, sheet_pos, sheet, col_no, names.text AS variable_name, units.text AS unit_or_type
FROM (FROM filled WHERE row_no = 4) names
FULL JOIN (FROM filled WHERE row_no = 3) units USING (workbook_id, sheet_pos, sheet, col_no)
