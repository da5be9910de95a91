-- uses: series
SELECT valuetype_id, site, level, date, (sum(time_us) // (count(*) * 1000000))::INTEGER AS time_s,
       count(*) AS n_rows, count(value) AS n_values, count(DISTINCT value) AS n_distinct,
       avg(value) AS v_mean, coalesce(sum(value), 0) AS v_sum, min(value) AS v_min, max(value) AS v_max,
       median(value) AS v_median, stddev_samp(value) AS v_std, var_samp(value) AS v_var,
       stddev_samp(value) / sqrt(count(value)) AS v_sem,
       first(value ORDER BY dataset_id, time, value) FILTER (value IS NOT NULL) AS v_first,
       last(value ORDER BY dataset_id, time, value) FILTER (value IS NOT NULL) AS v_last
FROM series WHERE site IS NOT NULL AND valuetype_id IS NOT NULL
GROUP BY ALL
