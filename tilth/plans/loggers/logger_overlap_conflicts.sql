-- uses: logger_readings
SELECT dataset_id, time, count(*) AS n_readings, count(DISTINCT file_id) AS n_files,
       count(DISTINCT value) AS n_versions, min(value) AS low, max(value) AS high
FROM logger_readings WHERE value IS NOT NULL
GROUP BY ALL HAVING n_versions > 1
