-- uses: glossary
SELECT * FROM glossary
