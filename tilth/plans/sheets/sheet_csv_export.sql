-- uses: soil
SELECT row_number() OVER (
           ORDER BY sampling_location_number, date_of_measurement, time_of_measurement, me_soil_layer_top_depth,
                    soil_water, soil_water_stdev, soil_temperature, soil_conductivity, water_table_depth, note
       ) AS position,
       * REPLACE (
           date_of_measurement::VARCHAR AS date_of_measurement,
           if(time_of_measurement BETWEEN 0 AND 86399, (TIME '00:00' + to_seconds(time_of_measurement))::VARCHAR, NULL)
               AS time_of_measurement
       )
FROM soil
