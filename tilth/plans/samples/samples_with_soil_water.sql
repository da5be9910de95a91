-- uses: samples, current_readings, described
SELECT sample_no, treatment_number, level, time AS reading_time, value / 100 AS soil_water
FROM (SELECT *, sampled_on + to_seconds(time_s) AS moment FROM samples)
LEFT JOIN (FROM current_readings JOIN described USING (dataset_id) WHERE valuetype_id = 10)
    ON site = treatment_number AND time >= moment - INTERVAL 24 HOURS AND time <= moment
QUALIFY row_number() OVER (PARTITION BY sample_no, level ORDER BY time DESC, dataset_id DESC) = 1
