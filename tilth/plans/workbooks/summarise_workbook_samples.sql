-- uses: read_cells, column_factors
WITH header AS (
    SELECT workbook_id, sheet_pos, sheet, text AS own_name, min(col_no) AS col_no FROM read_cells
    WHERE (sheet, row_no) IN (('Samples', 1), ('FINAL_GROWTH', 4)) AND text IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT * FROM read_cells LEFT JOIN header USING (workbook_id, sheet_pos, sheet, col_no)
    WHERE (sheet = 'Samples' AND row_no > 1 OR sheet = 'FINAL_GROWTH' AND row_no > 4) AND NOT blank
), mappings AS (
    SELECT workbook_id, sheet, s.text AS source, t.text AS target, t.as_integer AS treatment
    FROM read_cells s LEFT JOIN (FROM read_cells WHERE col_no = 1) t USING (workbook_id, sheet_pos, sheet, row_no)
    WHERE row_no > 1 AND s.col_no = 2 AND (sheet = 'ids' OR sheet = 'variables' AND t.text IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY workbook_id, sheet, s.text ORDER BY sheet_pos DESC, row_no DESC) = 1
), renamed AS (
    SELECT h.workbook_id, own_name, (sheet_pos, col_no) AS place,
           coalesce(target, own_name) = 'id'
               AND h.workbook_id IN (SELECT workbook_id FROM read_cells WHERE sheet = 'ids') AS by_id,
           coalesce(target, own_name) AS name
    FROM header h LEFT JOIN mappings m ON m.workbook_id = h.workbook_id AND m.sheet = 'variables' AND source = own_name
    WHERE h.sheet = 'Samples'
), targets AS (
    SELECT DISTINCT workbook_id, own_name AS name FROM header WHERE sheet = 'FINAL_GROWTH'
), factors AS (
    SELECT * EXCLUDE (sheet) FROM column_factors WHERE sheet = 'Samples'
), shared AS (
    SELECT * FROM (SELECT * REPLACE (if(by_id, 'treatment_number', name) AS name) FROM renamed)
    JOIN targets USING (workbook_id, name) LEFT JOIN factors USING (workbook_id, name)
    QUALIFY row_number() OVER (PARTITION BY workbook_id, name ORDER BY by_id DESC, place) = 1
), books AS (
    SELECT workbook_id FROM shared WHERE name IN ('treatment_number', 'date_of_measurement')
    GROUP BY ALL HAVING count(*) = 2
    EXCEPT SELECT workbook_id FROM factors ANTI JOIN shared USING (workbook_id, name)
), measures AS (
    SELECT workbook_id, name, place = min(place) OVER (PARTITION BY workbook_id) AS counted
    FROM shared WHERE name NOT IN ('treatment_number', 'date_of_measurement', 'RP')
), samples AS (
    SELECT f.workbook_id, name, if(name = 'time_of_measurement', as_clock, as_number * coalesce(factor, 1)) AS value,
           max(if(by_id, treatment, as_integer)) FILTER (name = 'treatment_number') OVER own_row AS treatment_number,
           max(as_date_time) FILTER (name = 'date_of_measurement') OVER own_row AS date_of_measurement
    FROM filled f JOIN shared USING (workbook_id, own_name)
    LEFT JOIN mappings m ON m.workbook_id = f.workbook_id AND m.sheet = 'ids' AND source = text
    WHERE f.sheet = 'Samples'
    WINDOW own_row AS (PARTITION BY f.workbook_id, sheet_pos, row_no)
    QUALIFY treatment_number IS NOT NULL AND date_of_measurement IS NOT NULL
), figures AS (
    SELECT workbook_id, treatment_number, date_of_measurement, m.name, counted,
           avg(value) FILTER (s.name = m.name) AS mean, stddev_samp(value) FILTER (s.name = m.name) AS stdev,
           count(value) FILTER (s.name = m.name) AS n
    FROM samples s JOIN measures m USING (workbook_id) GROUP BY ALL
), results AS (
    SELECT * FROM (
        SELECT *, 1 AS rank, name AS variable, mean AS result FROM figures
        UNION ALL SELECT *, 0, name || '_stdev', stdev FROM figures WHERE name <> 'time_of_measurement'
        UNION ALL SELECT *, 0, 'number_of_samples', n FROM figures WHERE counted
    )
    QUALIFY rank = min(rank) OVER (PARTITION BY workbook_id, treatment_number, date_of_measurement, variable)
), sheet_rows AS (
    SELECT workbook_id, max(as_integer) FILTER (own_name = 'treatment_number') AS treatment_number,
           max(as_date_time) FILTER (own_name = 'date_of_measurement') AS date_of_measurement, sheet_pos, row_no
    FROM filled WHERE sheet = 'FINAL_GROWTH' GROUP BY ALL
), merged AS (
    FROM sheet_rows
    UNION ALL
    SELECT DISTINCT workbook_id, treatment_number, date_of_measurement, NULL, NULL
    FROM samples ANTI JOIN sheet_rows USING (workbook_id, treatment_number, date_of_measurement)
)
SELECT workbook_id, treatment_number, date_of_measurement, variable,
       CASE WHEN text IS NOT NULL THEN as_number WHEN variable <> 'time_of_measurement' THEN result END AS value,
       CASE WHEN text IS NOT NULL THEN if(as_number IS NULL, text, NULL)
            WHEN variable = 'time_of_measurement' THEN (TIME '00:00:00' + to_seconds(floor(result)))::VARCHAR END AS text
FROM merged JOIN books USING (workbook_id)
JOIN (SELECT workbook_id, name AS variable FROM targets) USING (workbook_id)
LEFT JOIN (SELECT *, own_name AS variable FROM filled) USING (workbook_id, sheet_pos, row_no, variable)
LEFT JOIN results USING (workbook_id, treatment_number, date_of_measurement, variable)
WHERE variable NOT IN ('treatment_number', 'date_of_measurement')
