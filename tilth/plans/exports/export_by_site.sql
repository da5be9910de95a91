-- uses: main_station as series, weather_filled
SELECT * FROM weather_filled
