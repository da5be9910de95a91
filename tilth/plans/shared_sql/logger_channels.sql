-- uses: logger_lines
WITH entries AS (
    SELECT * FROM channel_map QUALIFY entry_no = max(entry_no) OVER (PARTITION BY datalogger, channel_name)
), wanted AS (
    SELECT *, 'SEVolt_Avg(' || channel || ')' AS channel_name
    FROM (SELECT file_id, datalogger, received_at, unnest(range(1, 13))::INTEGER AS channel FROM logger_files)
)
SELECT file_id, received_at, channel, dataset_id, list_position(names, channel_name) AS place,
       list_position(names, 'TIMESTAMP') AS time_place
FROM wanted
LEFT JOIN entries USING (datalogger, channel_name)
LEFT JOIN (SELECT file_id, names FROM logger_lines WHERE line_no = 2) USING (file_id)
