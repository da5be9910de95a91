-- uses: current_readings, newest_readings
WITH held AS (
    SELECT dataset_id, time, value AS old, true AS known
    FROM (SELECT DISTINCT dataset_id, time FROM records) LEFT JOIN current_readings USING (dataset_id, time)
)
SELECT dataset_id, time, coalesce(n.value, old) AS value,
       CASE WHEN known IS NULL THEN 'inserted'
            WHEN n.value IS NOT NULL AND n.value IS DISTINCT FROM old THEN 'updated' ELSE 'unchanged' END AS action
FROM held FULL JOIN newest_readings n USING (dataset_id, time)
