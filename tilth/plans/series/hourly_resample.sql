-- uses: current_readings
WITH grid AS (
    SELECT dataset_id, unnest(generate_series(date_trunc('hour', min(time)), max(time), INTERVAL 1 HOUR)) AS time
    FROM current_readings GROUP BY dataset_id
)
SELECT g.dataset_id, g.time,
       if(a.time = g.time, a.value, a.value + (b.value - a.value) * (epoch_us(g.time) - epoch_us(a.time))
                                              / (epoch_us(b.time) - epoch_us(a.time))) AS value,
       a.time <> g.time AS interpolated
FROM grid g
ASOF JOIN current_readings a ON a.dataset_id = g.dataset_id AND g.time >= a.time
ASOF JOIN current_readings b ON b.dataset_id = g.dataset_id AND g.time <= b.time
WHERE b.time <= a.time + INTERVAL 6 HOURS
