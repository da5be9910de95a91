-- uses: samples
SELECT sampled_on AS date_of_measurement, h_cm * 0.01 AS height, mass, leaf_area, time_s AS time_of_measurement, rp,
       remark AS note, treatment_number
FROM samples
