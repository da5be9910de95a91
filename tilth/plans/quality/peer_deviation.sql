-- uses: current_readings, described
WITH daily AS (
    SELECT dataset_id, time::DATE AS date, median(value) AS value FROM current_readings GROUP BY ALL
), compared AS (
    SELECT dataset_id, date - DATE '1970-01-01' AS day, value - median(value) OVER w AS deviation
    FROM daily JOIN described USING (dataset_id)
    WHERE project_id IS NOT NULL AND valuetype_id IS NOT NULL
    WINDOW w AS (PARTITION BY project_id, valuetype_id, level, date)
    QUALIFY count(*) OVER w >= 3
)
SELECT dataset_id, count(*) AS n_days, avg(deviation) AS bias, max(abs(deviation)) AS worst,
       if(count(*) > 1, regr_slope(deviation, day), NULL) AS drift_per_day
FROM compared GROUP BY ALL
