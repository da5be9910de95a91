-- uses: logger_readings, described, series
WITH voltages AS (
    SELECT dataset_id, date_trunc('hour', time) AS hour, avg(value) AS x
    FROM logger_readings WHERE value IS NOT NULL GROUP BY ALL
), radiation AS (
    SELECT site, date_trunc('hour', time) AS hour, avg(value) AS y
    FROM series WHERE valuetype_id = 4 AND value BETWEEN 0 AND 1500 GROUP BY ALL
)
SELECT dataset_id, count(*) AS n_pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       corr(x, y) ** 2 AS r2
FROM voltages JOIN described USING (dataset_id) JOIN radiation USING (site, hour)
GROUP BY ALL HAVING n_pairs >= 10 AND max(x) - min(x) > 0.001 AND max(y) - min(y) > 0.001
