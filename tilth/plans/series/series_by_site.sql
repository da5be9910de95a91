-- uses: main_station
SELECT valuetype_id, level, date, time_us, value FROM main_station
