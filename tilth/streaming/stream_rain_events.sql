-- uses: series
WITH wet AS (
    SELECT dataset_id, time, value,
           time > lag(time) OVER (PARTITION BY dataset_id ORDER BY time) + INTERVAL 6 HOURS AS starts
    FROM series WHERE valuetype_id = 2 AND value > 0
)
SELECT dataset_id, min(time) AS first_time, max(time) AS last_time, count(*) AS n_rows, sum(value) AS rain_mm,
       max(value) AS peak_mm
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY dataset_id ORDER BY time) AS event FROM wet)
GROUP BY dataset_id, event
