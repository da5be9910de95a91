-- uses: logger_lines, logger_channels
WITH headers AS (
    SELECT file_id, bool_or(place IS NULL OR time_place IS NULL) AS lacks_column,
           min(channel) FILTER (dataset_id IS NULL) AS channel
    FROM logger_channels GROUP BY ALL
), bodies AS (
    SELECT file_id, count(*) AS data_lines, min(line_no) FILTER (time IS NULL) AS first_bad_line,
           min(time) AS first_time, max(time) AS last_time
    FROM logger_lines WHERE is_data GROUP BY ALL
)
SELECT *, CASE WHEN lacks_column THEN 'bad_header' WHEN first_bad_line IS NOT NULL THEN 'bad_time'
               WHEN channel IS NOT NULL THEN 'unmapped_channel' ELSE 'ok' END AS verdict
FROM headers LEFT JOIN bodies USING (file_id)
