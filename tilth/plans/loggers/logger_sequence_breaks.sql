-- uses: logger_lines
WITH counted AS (
    SELECT DISTINCT datalogger, time, record_no FROM logger_lines JOIN logger_files USING (file_id)
    WHERE is_data AND datalogger IS NOT NULL AND time IS NOT NULL AND record_no IS NOT NULL
), paired AS (
    SELECT *, lag(time) OVER w AS prev_time, lag(record_no) OVER w AS prev_record_no
    FROM counted WINDOW w AS (PARTITION BY datalogger ORDER BY time, record_no)
)
SELECT *, CASE WHEN time = prev_time THEN 'same_time' WHEN record_no <= prev_record_no THEN 'counter_back'
               WHEN record_no > prev_record_no + 1 THEN 'counter_jump' END AS kind
FROM paired WHERE kind IS NOT NULL
