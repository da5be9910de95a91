-- uses: logger_lines, logger_channels, logger_verdicts
SELECT file_id, received_at, line_no, channel, time, dataset_id,
       if(isfinite(numbers[place]), numbers[place], NULL) AS value
FROM logger_lines JOIN logger_channels USING (file_id)
WHERE is_data AND file_id IN (SELECT file_id FROM logger_verdicts WHERE verdict = 'ok')
