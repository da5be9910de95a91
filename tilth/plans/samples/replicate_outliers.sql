-- uses: samples
SELECT sample_no, measure, treatment_number, sampled_on, value, median(value) OVER w AS median,
       count(*) OVER w AS n_values
FROM samples UNPIVOT (value FOR measure IN (h_cm, mass, leaf_area))
WHERE treatment_number IS NOT NULL AND sampled_on IS NOT NULL
WINDOW w AS (PARTITION BY treatment_number, sampled_on, measure)
QUALIFY n_values >= 3 AND median > 0 AND (value > 4 * median OR value < median / 4)
