-- The cells below row 4, with their column's name and every reading of their text.
WITH header AS (
    SELECT workbook_id, sheet_pos, sheet, text AS name, min(col_no) AS col_no
    FROM workbook_cells WHERE row_no = 4 AND text IS NOT NULL GROUP BY ALL
)
SELECT workbook_id, sheet_pos, sheet, row_no, name, text,
       try_cast(regexp_extract(text, '^ *([+-]?\d{1,18}) *$', 1) AS BIGINT) AS as_integer,
       try_cast(regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS as_number,
       try_cast(regexp_extract(text, '^ *(\d{4}-\d\d-\d\d)( |$)', 1) AS DATE) AS as_date,
       epoch(try_cast(regexp_extract(text, '^ *(([01]?\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIME))::INTEGER AS as_clock
FROM workbook_cells LEFT JOIN header USING (workbook_id, sheet_pos, sheet, col_no)
WHERE row_no > 4 AND text IS NOT NULL
