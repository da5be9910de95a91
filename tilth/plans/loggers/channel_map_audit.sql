WITH resolved AS (
    SELECT datalogger, channel_name, last(dataset_id ORDER BY entry_no) AS dataset_id,
           count(*) AS n_entries, count(DISTINCT dataset_id) AS n_targets
    FROM channel_map WHERE datalogger IS NOT NULL AND channel_name IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN dataset_id IS NULL THEN 'unmapped'
               WHEN dataset_id NOT IN (SELECT dataset_id FROM datasets) THEN 'unknown_dataset'
               WHEN count(*) OVER (PARTITION BY dataset_id) > 1 THEN 'shared' ELSE 'ok' END AS status
FROM resolved
