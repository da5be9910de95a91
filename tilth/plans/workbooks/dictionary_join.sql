-- uses: glossary, definitions
SELECT * FROM glossary LEFT JOIN definitions USING (variable_name)
