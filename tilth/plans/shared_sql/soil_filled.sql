-- uses: soil, exported
-- One merge per directive, each on the result of the one before.
WITH RECURSIVE incoming AS (
    SELECT *, dense_rank() OVER (ORDER BY valuetype_id, position) AS step FROM exported
    WHERE variable IN ('soil_water', 'soil_water_stdev', 'soil_temperature', 'soil_conductivity', 'water_table_depth')
), new_keys AS (
    SELECT site AS sampling_location_number, date AS date_of_measurement, time_s AS time_of_measurement,
           level AS me_soil_layer_top_depth
    FROM incoming
    EXCEPT SELECT sampling_location_number, date_of_measurement, time_of_measurement, me_soil_layer_top_depth FROM soil
), merged AS (
    SELECT *, 0 AS step FROM (FROM soil UNION ALL BY NAME FROM new_keys)
    UNION ALL
    SELECT m.* REPLACE (
        coalesce(soil_water, if(variable = 'soil_water', value, NULL)) AS soil_water,
        coalesce(soil_water_stdev, if(variable = 'soil_water_stdev', value, NULL)) AS soil_water_stdev,
        coalesce(soil_temperature, if(variable = 'soil_temperature', value, NULL)) AS soil_temperature,
        coalesce(soil_conductivity, if(variable = 'soil_conductivity', value, NULL)) AS soil_conductivity,
        coalesce(water_table_depth, if(variable = 'water_table_depth', value, NULL)) AS water_table_depth,
        m.step + 1 AS step
    )
    FROM merged m LEFT JOIN incoming i
        ON i.step = m.step + 1 AND site = sampling_location_number AND date = date_of_measurement
        AND time_s = time_of_measurement AND level IS NOT DISTINCT FROM me_soil_layer_top_depth
    WHERE m.step < (SELECT max(step) FROM incoming)
)
SELECT * EXCLUDE (step) FROM merged QUALIFY step = max(step) OVER ()
