-- uses: growth, soil, weather
SELECT sheet, site, date, time_s, level, rp, count(*) AS n_rows, count(DISTINCT variant) AS n_variants
FROM (
    SELECT 'soil_sheet' AS sheet, sampling_location_number AS site, date_of_measurement AS date,
           time_of_measurement AS time_s, me_soil_layer_top_depth AS level, NULL AS rp,
           dense_rank() OVER (ORDER BY soil) AS variant
    FROM soil
    UNION ALL
    SELECT 'growth_sheet', treatment_number, date_of_measurement, NULL, NULL, rp, dense_rank() OVER (ORDER BY growth)
    FROM growth
    UNION ALL
    SELECT 'weather_sheet', weather_station_id, weather_date, NULL, NULL, NULL, dense_rank() OVER (ORDER BY weather)
    FROM weather
)
GROUP BY ALL HAVING n_rows > 1
