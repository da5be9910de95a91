SELECT treatment_number, date_of_measurement, rp, time_of_measurement,
       if(isfinite(COLUMNS('height|mass|leaf')), COLUMNS('height|mass|leaf'), NULL), number_of_samples, note
FROM growth_sheet
