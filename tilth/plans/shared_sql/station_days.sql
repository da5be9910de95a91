-- uses: weather
SELECT weather_station_id, weather_date, avg(COLUMNS('^(t_|rain)'))
FROM weather WHERE weather_station_id IS NOT NULL AND weather_date IS NOT NULL
GROUP BY ALL
