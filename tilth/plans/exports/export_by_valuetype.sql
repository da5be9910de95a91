-- uses: project_soil_water as series, soil_filled
SELECT * FROM soil_filled
