-- uses: logger_lines, logger_channels, logger_verdicts
WITH first_entries AS (
    SELECT datalogger, channel_name, dataset_id AS first_id FROM channel_map
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY datalogger, channel_name)
), channels AS (
    SELECT file_id, channel, place,
           if(count(first_id) OVER own_file = 12, first_id, NULL) AS old_dataset_id,
           if(count(dataset_id) OVER own_file = 12, dataset_id, NULL) AS dataset_id
    FROM (SELECT *, 'SEVolt_Avg(' || channel || ')' AS channel_name FROM logger_channels)
    JOIN logger_files USING (file_id)
    LEFT JOIN first_entries USING (datalogger, channel_name)
    WHERE file_id IN (SELECT file_id FROM logger_verdicts WHERE verdict IN ('ok', 'unmapped_channel'))
    WINDOW own_file AS (PARTITION BY file_id)
)
SELECT file_id, line_no, channel, time, if(isfinite(numbers[place]), numbers[place], NULL) AS value,
       old_dataset_id, dataset_id,
       CASE WHEN old_dataset_id IS NULL THEN 'added' WHEN dataset_id IS NULL THEN 'withdrawn' ELSE 'moved' END AS change
FROM logger_lines JOIN channels USING (file_id)
WHERE is_data AND old_dataset_id IS DISTINCT FROM dataset_id
