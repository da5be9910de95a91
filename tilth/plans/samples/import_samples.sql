-- uses: growth, samples
SELECT coalesce(g.treatment_number, s.treatment_number) AS treatment_number,
       coalesce(date_of_measurement, sampled_on) AS date_of_measurement, coalesce(g.rp, s.rp) AS rp,
       coalesce(time_of_measurement, time_s) AS time_of_measurement,
       coalesce(height, h_cm * 0.01) AS height, height_stdev, coalesce(g.mass, s.mass) AS mass, mass_stdev,
       coalesce(g.leaf_area, s.leaf_area) AS leaf_area, number_of_samples, coalesce(note, remark) AS note
FROM growth g FULL JOIN samples s
    ON g.treatment_number IS NOT DISTINCT FROM s.treatment_number
    AND date_of_measurement IS NOT DISTINCT FROM sampled_on AND g.rp IS NOT DISTINCT FROM s.rp
