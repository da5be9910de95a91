-- uses: growth, sample_summaries
SELECT treatment_number, date_of_measurement, rp,
       coalesce(time_of_measurement, floor(time_s)::INTEGER) AS time_of_measurement,
       coalesce(g.height, s.height) AS height, coalesce(g.height_stdev, s.height_stdev) AS height_stdev,
       coalesce(g.mass, s.mass) AS mass, coalesce(g.mass_stdev, s.mass_stdev) AS mass_stdev,
       coalesce(g.leaf_area, s.leaf_area) AS leaf_area,
       coalesce(g.number_of_samples, s.number_of_samples) AS number_of_samples, note
FROM growth g FULL JOIN sample_summaries s USING (treatment_number, date_of_measurement)
