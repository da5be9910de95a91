-- uses: samples
SELECT sample_no, s.sampled_on, s.h_cm, s.mass, s.leaf_area, clock, s.rp, observer, s.remark, treatment_number
FROM samples s JOIN field_samples USING (sample_no)
