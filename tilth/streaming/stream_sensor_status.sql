-- uses: stored
SELECT *, last_time IS NULL OR last_time < (SELECT max(time) FROM stored) - INTERVAL 48 HOURS AS silent
FROM (
    SELECT dataset_id, count(*) AS n_rows, count(*) - count(value) AS n_missing,
           max(time) FILTER (value IS NOT NULL) AS last_time,
           last(value ORDER BY time, stored_at, value) FILTER (value IS NOT NULL) AS last_value
    FROM stored GROUP BY dataset_id
)
