-- uses: logger_readings
SELECT time, dataset_id, value FROM logger_readings WHERE time BETWEEN '2026-05-14 10:00:00' AND '2026-05-21 12:00:00'
