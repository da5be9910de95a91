-- uses: current_readings
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY time)
              - row_number() OVER (PARTITION BY dataset_id, value ORDER BY time) AS island
    FROM current_readings
)
SELECT dataset_id, min(time) AS first_time, max(time) AS last_time, value, count(*) AS n_readings
FROM islands WHERE value <> 0
GROUP BY dataset_id, value, island HAVING n_readings >= 6
