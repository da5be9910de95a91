-- uses: templates
SELECT h.workbook_id, h.sheet_pos, h.sheet, h.col_no, h.text AS variable_name,
       count(DISTINCT d.row_no) AS data_rows, count(*) FILTER (d.col_no = h.col_no) AS n_filled,
       count(*) FILTER (d.col_no = h.col_no AND regexp_full_match(d.text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
           AS n_numeric,
       n_filled / nullif(data_rows, 0) AS filled_share
FROM (FROM templates WHERE row_no = 4 AND text IS NOT NULL) h
LEFT JOIN (FROM templates WHERE row_no > 4 AND text IS NOT NULL) d USING (workbook_id, sheet_pos, sheet)
GROUP BY h.workbook_id, h.sheet_pos, h.sheet, h.col_no, h.text
