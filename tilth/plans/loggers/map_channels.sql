-- uses: logger_readings
SELECT * FROM logger_readings
