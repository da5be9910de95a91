-- uses: current_readings
WITH held AS (
    SELECT *, least(lead(time, 1, time) OVER (PARTITION BY dataset_id ORDER BY time), time + INTERVAL 6 HOURS) AS until
    FROM current_readings
), pieces AS (
    SELECT *, (epoch_us(least(until, (date + 1)::TIMESTAMP)) - epoch_us(greatest(time, date::TIMESTAMP))) / 1e6 AS span
    FROM (SELECT *, unnest([time::DATE, time::DATE + 1]) AS date FROM held)
)
SELECT dataset_id, date, sum(span) AS covered_s, sum(value * span) / sum(span) AS mean
FROM pieces WHERE span > 0 GROUP BY ALL
