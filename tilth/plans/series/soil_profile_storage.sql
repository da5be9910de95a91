-- uses: current_readings, described
WITH means AS (
    SELECT site, time::DATE AS date, level, avg(value) AS mean FROM current_readings JOIN described USING (dataset_id)
    WHERE valuetype_id = 10 AND site IS NOT NULL AND level >= 0 AND level < 1 AND value BETWEEN 0 AND 100
    GROUP BY ALL
), layers AS (
    SELECT *, lead(level, 1, 1.0) OVER (PARTITION BY site, date ORDER BY level) - level AS thickness FROM means
)
SELECT site, date, count(*) AS n_layers, min(level) AS top_level, sum(mean * thickness * 10) AS storage_mm
FROM layers GROUP BY ALL
