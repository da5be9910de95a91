-- uses: templates, read_cells, column_factors
WITH header AS (
    SELECT *, list(name) OVER (PARTITION BY workbook_id, sheet_pos, sheet) AS names
    FROM (
        SELECT workbook_id, sheet_pos, sheet, text AS name, min(col_no) AS col_no
        FROM templates WHERE row_no = 4 AND text IS NOT NULL GROUP BY ALL
    )
), filled AS (
    SELECT *, as_number * coalesce(factor, 1) AS product, if(isfinite(product), product, NULL) AS value,
           if('sampling_location_number' IN names, 'sampling_location_number', 'weather_station_id') AS site_name,
           if('date_of_measurement' IN names, 'date_of_measurement', 'weather_date') AS date_name
    FROM read_cells JOIN header USING (workbook_id, sheet_pos, sheet, col_no)
    LEFT JOIN column_factors USING (workbook_id, sheet, name)
    WHERE row_no > 4 AND NOT blank
), keys AS (
    SELECT workbook_id, sheet_pos, sheet, row_no,
           max(as_integer) FILTER (name = site_name) AS site,
           max(as_integer) FILTER (name = 'treatment_number') AS treatment_number,
           max(as_integer) FILTER (name = 'RP') AS rp,
           max(as_date) FILTER (name = date_name) AS date,
           max(as_clock) FILTER (name = 'time_of_measurement') AS time_s,
           max(value) FILTER (name = 'me_soil_layer_top_depth') AS level
    FROM filled GROUP BY ALL
)
SELECT workbook_id, sheet_pos, sheet, row_no, col_no, site, treatment_number, rp, date, time_s, level,
       name AS variable, value, if(as_number IS NULL, text, NULL) AS text
FROM filled JOIN keys USING (workbook_id, sheet_pos, sheet, row_no)
WHERE name NOT IN (site_name, date_name, 'treatment_number', 'RP', 'time_of_measurement', 'me_soil_layer_top_depth')
