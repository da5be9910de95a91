-- uses: growth, samples
SELECT coalesce(s.treatment_number, g.treatment_number) AS treatment_number,
       coalesce(sampled_on, date_of_measurement) AS date_of_measurement, coalesce(s.rp, g.rp) AS rp,
       coalesce(time_s, time_of_measurement) AS time_of_measurement,
       coalesce(h_cm * 0.01, height) AS height, height_stdev, coalesce(s.mass, g.mass) AS mass, mass_stdev,
       coalesce(s.leaf_area, g.leaf_area) AS leaf_area, number_of_samples, coalesce(remark, note) AS note
FROM growth g FULL JOIN samples s
    ON g.treatment_number IS NOT DISTINCT FROM s.treatment_number
    AND date_of_measurement IS NOT DISTINCT FROM sampled_on AND g.rp IS NOT DISTINCT FROM s.rp
