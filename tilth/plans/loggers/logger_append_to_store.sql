-- uses: stored, logger_readings
SELECT * FROM stored UNION ALL SELECT dataset_id, time, value, received_at FROM logger_readings
