-- uses: project_soil_water
SELECT site, level, date, time_us, value FROM project_soil_water
