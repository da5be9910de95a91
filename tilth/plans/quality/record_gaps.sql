-- uses: current_readings
WITH steps AS (
    SELECT dataset_id, lag(time) OVER (PARTITION BY dataset_id ORDER BY time) AS gap_start, time AS gap_end,
           epoch_us(gap_end) - epoch_us(gap_start) AS step
    FROM current_readings
)
SELECT dataset_id, gap_start, gap_end, step / 1e6 AS gap_s, median(step) OVER w / 1e6 AS usual_step_s
FROM steps WINDOW w AS (PARTITION BY dataset_id)
QUALIFY step > 3 * median(step) OVER w
