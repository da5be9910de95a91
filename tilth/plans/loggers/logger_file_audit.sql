-- uses: logger_verdicts
SELECT file_id, verdict, coalesce(data_lines, 0) AS data_lines,
       if(verdict = 'bad_time', first_bad_line, NULL) AS first_bad_line,
       if(verdict = 'unmapped_channel', channel, NULL) AS channel,
       if(verdict = 'bad_header', NULL, first_time) AS first_time,
       if(verdict = 'bad_header', NULL, last_time) AS last_time
FROM logger_verdicts
