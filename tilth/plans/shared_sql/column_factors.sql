SELECT workbook_id, sheet, variable_name AS name, factor FROM unit_factors WHERE variable_name IS NOT NULL
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY workbook_id, sheet, variable_name) AND isfinite(factor)
