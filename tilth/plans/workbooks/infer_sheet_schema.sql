-- uses: templates, named_cells
WITH names AS (
    SELECT sheet, text AS name, min(col_no) AS first_col FROM templates WHERE row_no = 4 AND text IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT names.*, count(text) AS n_cells, count(*) FILTER (isfinite(as_number)) AS numbers,
           count(as_date) AS dates, count(as_clock) AS clocks
    FROM names LEFT JOIN named_cells USING (sheet, name) GROUP BY ALL
)
SELECT sheet, name, first_col,
       CASE WHEN n_cells = 0 THEN NULL WHEN numbers >= 0.9 * n_cells THEN 'number'
            WHEN dates >= 0.9 * n_cells THEN 'date' WHEN clocks >= 0.9 * n_cells THEN 'clock' ELSE 'text' END AS kind,
       n_cells, if(kind <> 'text', n_cells - greatest(numbers, dates, clocks), 0) AS n_unreadable
FROM counted
