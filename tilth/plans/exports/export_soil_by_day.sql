-- uses: soil, daily_values
WITH winners AS (
    SELECT site, date, level, variable,
           last(value ORDER BY valuetype_id, position) FILTER (value IS NOT NULL) AS value
    FROM daily_values
    WHERE variable IN ('soil_water', 'soil_water_stdev', 'soil_temperature', 'soil_conductivity', 'water_table_depth')
    GROUP BY ALL
), days AS (
    SELECT site, date, level, map_from_entries(list((variable, value))) AS offered FROM winners GROUP BY ALL
)
SELECT coalesce(sampling_location_number, site) AS sampling_location_number,
       coalesce(date_of_measurement, date) AS date_of_measurement,
       time_of_measurement,
       coalesce(me_soil_layer_top_depth, level) AS me_soil_layer_top_depth,
       coalesce(offered['soil_water'], soil_water) AS soil_water,
       coalesce(offered['soil_water_stdev'], soil_water_stdev) AS soil_water_stdev,
       coalesce(offered['soil_temperature'], soil_temperature) AS soil_temperature,
       coalesce(offered['soil_conductivity'], soil_conductivity) AS soil_conductivity,
       coalesce(offered['water_table_depth'], water_table_depth) AS water_table_depth,
       note
FROM soil FULL JOIN days
    ON site = sampling_location_number AND date = date_of_measurement
    AND level IS NOT DISTINCT FROM me_soil_layer_top_depth
