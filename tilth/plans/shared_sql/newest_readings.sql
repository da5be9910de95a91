-- uses: logger_readings
SELECT dataset_id, time, value FROM logger_readings
QUALIFY row_number() OVER (
    PARTITION BY dataset_id, time ORDER BY value IS NULL, received_at DESC, file_id DESC, line_no DESC, channel DESC
) = 1
