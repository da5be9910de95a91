-- uses: weather, named_cells
WITH located AS (
    SELECT *, max(as_integer) FILTER (name = 'weather_station_id') OVER w AS weather_station_id,
           max(as_date) FILTER (name = 'weather_date') OVER w AS weather_date,
           (workbook_id, sheet_pos, row_no) AS place
    FROM named_cells WHERE sheet = 'WEATHER' WINDOW w AS (PARTITION BY workbook_id, sheet_pos, row_no)
), firsts AS (
    SELECT weather_station_id, weather_date, name, arg_min(as_number, place) AS number, arg_min(text, place) AS text
    FROM located WHERE weather_station_id IS NOT NULL AND weather_date IS NOT NULL AND name IS NOT NULL GROUP BY ALL
), submitted AS (
    SELECT weather_station_id, weather_date, map_from_entries(list((name, number))) AS offered,
           max(text) FILTER (name = 'note') AS offered_note
    FROM firsts GROUP BY ALL
)
SELECT weather_station_id, weather_date,
       coalesce(t_min, offered['t_min']) AS t_min, coalesce(t_max, offered['t_max']) AS t_max,
       coalesce(t_mean, offered['t_mean']) AS t_mean, coalesce(rain, offered['rain']) AS rain,
       coalesce(humidity, offered['humidity']) AS humidity, coalesce(radiation, offered['radiation']) AS radiation,
       coalesce(wind_run, offered['wind_run']) AS wind_run, coalesce(wind_max, offered['wind_max']) AS wind_max,
       coalesce(evaporation, offered['evaporation']) AS evaporation, coalesce(note, offered_note) AS note
FROM weather FULL JOIN submitted USING (weather_station_id, weather_date)
