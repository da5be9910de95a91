SELECT file_id, n_bytes, CASE WHEN n_bytes IS NULL THEN 'missing' WHEN listed THEN 'taken' ELSE 'unlisted' END AS status
FROM (
    SELECT file_id, nullif(strlen(content), 0) AS n_bytes, datalogger IN (SELECT datalogger FROM channel_map) AS listed
    FROM logger_files
)
WHERE listed OR n_bytes IS NOT NULL
