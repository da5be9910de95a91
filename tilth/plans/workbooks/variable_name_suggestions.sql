-- uses: templates
-- DuckDB measures edits in bytes, so each pair's own characters are first mapped to single bytes.
WITH known AS (
    SELECT DISTINCT text AS suggestion,
           translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS b
    FROM workbook_cells JOIN (
        SELECT workbook_id, sheet_pos, sheet, min(col_no) AS col_no FROM workbook_cells
        WHERE sheet = 'Dictionary' AND row_no = 1 AND text = 'Variable_Name' GROUP BY ALL
    ) USING (workbook_id, sheet_pos, sheet, col_no)
    WHERE row_no > 1 AND text IS NOT NULL
), headers AS (
    SELECT text AS variable_name, count(*) AS n_columns,
           translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS a
    FROM templates WHERE row_no = 4 AND text IS NOT NULL AND text NOT IN (SELECT suggestion FROM known)
    GROUP BY text
), pairs AS (
    SELECT *, coalesce(array_to_string(list_distinct(regexp_extract_all(a || b, '(?s).')), ''), '') AS alphabet,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM headers JOIN known ON length(a) BETWEEN length(b) - 2 AND length(b) + 2
), nearest AS (
    SELECT variable_name, suggestion,
           levenshtein(translate(a, alphabet, bytes), translate(b, alphabet, bytes))::INTEGER AS distance
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY variable_name ORDER BY distance, suggestion) = 1
)
SELECT variable_name, n_columns, suggestion, distance FROM headers LEFT JOIN nearest USING (variable_name)
