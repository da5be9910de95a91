-- uses: directives, series, templates, routes
WITH pairs AS (
    SELECT workbook_id, unnest((SELECT list(directives) FROM directives), recursive := true)
    FROM (SELECT DISTINCT workbook_id FROM templates)
), explained AS (
    SELECT workbook_id, valuetype_id, position, variable, CASE
        WHEN factor = 0 THEN 'zero_factor'
        WHEN NOT usable THEN 'unknown_aggregation'
        WHEN NOT EXISTS (FROM series s WHERE s.valuetype_id = p.valuetype_id AND site IS NOT NULL) THEN 'no_data'
        WHEN r.sheet IS NULL THEN 'no_sheet'
        WHEN NOT EXISTS (
            FROM templates t
            WHERE t.workbook_id = r.workbook_id AND t.sheet_pos = r.sheet_pos AND t.sheet = r.sheet
                AND row_no = 4 AND text IN ('date_of_measurement', 'weather_date')
        ) THEN 'no_date_column'
    END AS reason
    FROM pairs p LEFT JOIN routes r USING (workbook_id, variable)
)
SELECT * FROM explained WHERE reason IS NOT NULL
