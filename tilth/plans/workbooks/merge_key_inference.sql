-- uses: sample_columns
WITH names AS (
    SELECT DISTINCT workbook_id, name, list_position(['treatment_number', 'date_of_measurement', 'RP'], name) AS key_no,
           EXISTS (
               FROM workbook_cells c
               WHERE c.workbook_id = s.workbook_id AND sheet = 'FINAL_GROWTH' AND row_no = 4 AND text = name
           ) AS shared
    FROM sample_columns s
)
SELECT workbook_id,
       if(bool_or(shared AND key_no = 1), string_agg(name, ',' ORDER BY key_no) FILTER (shared AND key_no > 0), NULL)
           AS merge_keys,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (shared AND key_no IS NULL), '') AS data_columns,
       count(*) FILTER (NOT shared) AS n_dropped
FROM (
    SELECT workbook_id FROM workbook_cells WHERE sheet = 'Samples'
    INTERSECT SELECT workbook_id FROM workbook_cells WHERE sheet = 'FINAL_GROWTH'
)
LEFT JOIN names USING (workbook_id)
GROUP BY workbook_id
