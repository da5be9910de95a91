-- uses: logger_readings
SELECT file_id, line_no, channel, time, dataset_id, value FROM logger_readings
