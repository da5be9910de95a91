-- uses: soil_filled, weather_filled
SELECT 'soil_sheet' AS sheet, sampling_location_number AS site, date_of_measurement AS date,
       time_of_measurement AS time_s, me_soil_layer_top_depth AS level, variable, value
FROM soil_filled UNPIVOT (value FOR variable IN (COLUMNS('^(soil|water)_')))
UNION ALL
SELECT 'weather_sheet', weather_station_id, weather_date, NULL, NULL, variable, value
FROM weather_filled UNPIVOT (value FOR variable IN (COLUMNS(* EXCLUDE (weather_station_id, weather_date, note))))
