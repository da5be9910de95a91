-- uses: directives, templates, routes
SELECT workbook_id, variable, sheet_pos, sheet, col_no, coalesce(n_sheets, 0) AS n_sheets
FROM (
    SELECT workbook_id, unnest((SELECT list(DISTINCT variable) FROM directives)) AS variable
    FROM (SELECT DISTINCT workbook_id FROM templates)
)
LEFT JOIN routes USING (workbook_id, variable)
