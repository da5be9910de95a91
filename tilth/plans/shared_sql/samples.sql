-- uses: plot_codes
SELECT sample_no, treatment_number, sampled_on, rp, remark,
       if(isfinite(COLUMNS('h_cm|mass|leaf_area')), COLUMNS('h_cm|mass|leaf_area'), NULL),
       epoch(try_cast(regexp_extract(clock, '^ *(([01]?\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIME))::INTEGER AS time_s
FROM field_samples LEFT JOIN plot_codes USING (plot_code)
