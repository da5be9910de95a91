-- uses: samples
SELECT treatment_number, sampled_on AS date_of_measurement, rp, arg_max(h_cm * 0.01, sample_no) AS height,
       arg_max(mass, sample_no) AS mass, arg_max(leaf_area, sample_no) AS leaf_area,
       arg_max(remark, sample_no) AS note, count(*) AS n_entries
FROM samples WHERE treatment_number IS NOT NULL AND sampled_on IS NOT NULL
GROUP BY ALL
