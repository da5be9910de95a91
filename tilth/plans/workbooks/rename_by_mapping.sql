-- uses: sample_columns
SELECT *, count(*) OVER (PARTITION BY workbook_id, sheet_pos, name) > 1 AS clash FROM sample_columns
