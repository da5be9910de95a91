SELECT sampling_location_number, date_of_measurement, time_of_measurement,
       if(isfinite(COLUMNS('soil_|water_')), COLUMNS('soil_|water_'), NULL), note
FROM soil_sheet
