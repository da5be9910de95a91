SELECT * FROM workbook_cells WHERE sheet NOT IN ('ReadMe', 'Glossary', 'Dictionary', 'Samples', 'variables', 'ids')
