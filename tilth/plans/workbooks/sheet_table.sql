-- uses: named_cells
SELECT workbook_id, sheet_pos, row_no,
       max(as_integer) FILTER (name = 'sampling_location_number') AS sampling_location_number,
       max(as_date) FILTER (name = 'date_of_measurement') AS date_of_measurement,
       max(as_clock) FILTER (name = 'time_of_measurement') AS time_of_measurement,
       max(as_number) FILTER (isfinite(as_number) AND name = 'me_soil_layer_top_depth') AS me_soil_layer_top_depth,
       max(as_number) FILTER (isfinite(as_number) AND name = 'soil_water') AS soil_water,
       max(as_number) FILTER (isfinite(as_number) AND name = 'soil_temperature') AS soil_temperature,
       max(text) FILTER (name = 'note') AS note,
       count(*) FILTER (
           name = 'sampling_location_number' AND as_integer IS NULL
           OR name = 'date_of_measurement' AND as_date IS NULL
           OR name = 'time_of_measurement' AND as_clock IS NULL
           OR name IN ('me_soil_layer_top_depth', 'soil_water', 'soil_temperature') AND as_number IS NULL
       )::INTEGER AS bad_cells
FROM named_cells WHERE sheet = 'SOIL'
GROUP BY workbook_id, sheet_pos, row_no
