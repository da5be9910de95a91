SELECT weather_station_id, weather_date,
       if(isfinite(COLUMNS('^(t_|ra|hu|wi|ev)')), COLUMNS('^(t_|ra|hu|wi|ev)'), NULL), note
FROM weather_sheet
