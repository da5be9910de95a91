-- uses: converted
SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM (
    SELECT valuetype_id, position, variable, site, level, date,
           (sum(time_us) // (count(*) * 1000000))::INTEGER AS time_s,
           CASE aggregation
               WHEN 'mean' THEN avg(value)
               WHEN 'min' THEN min(value)
               WHEN 'max' THEN max(value)
               WHEN 'median' THEN median(value)
               WHEN 'sum' THEN coalesce(sum(value), 0)
               WHEN 'prod' THEN coalesce(product(value), 1)
               WHEN 'std' THEN stddev_samp(value)
               WHEN 'var' THEN var_samp(value)
               WHEN 'sem' THEN stddev_samp(value) / sqrt(count(value))
               WHEN 'count' THEN count(value)
               WHEN 'nunique' THEN count(DISTINCT value)
               WHEN 'size' THEN count(*)
               WHEN 'first' THEN first(value ORDER BY dataset_id, time, value) FILTER (value IS NOT NULL)
               WHEN 'last' THEN last(value ORDER BY dataset_id, time, value) FILTER (value IS NOT NULL)
           END AS value
    FROM converted
    WHERE aggregation IS NOT NULL AND site IS NOT NULL
    GROUP BY valuetype_id, position, variable, aggregation, site, level, date
)
