-- uses: samples
SELECT treatment_number, sampled_on AS date_of_measurement,
       avg(h_cm * 0.01) AS height, stddev_samp(h_cm * 0.01) AS height_stdev,
       avg(mass) AS mass, stddev_samp(mass) AS mass_stdev,
       avg(leaf_area) AS leaf_area, stddev_samp(leaf_area) AS leaf_area_stdev,
       avg(time_s) AS time_s, stddev_samp(time_s) AS time_s_stdev, count(h_cm) AS number_of_samples
FROM samples WHERE treatment_number IS NOT NULL AND sampled_on IS NOT NULL
GROUP BY ALL
