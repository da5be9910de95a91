-- uses: growth, sample_summaries
SELECT treatment_number, date_of_measurement, rp,
       coalesce(floor(time_s)::INTEGER, time_of_measurement) AS time_of_measurement,
       coalesce(s.height, g.height) AS height, coalesce(s.height_stdev, g.height_stdev) AS height_stdev,
       coalesce(s.mass, g.mass) AS mass, coalesce(s.mass_stdev, g.mass_stdev) AS mass_stdev,
       coalesce(s.leaf_area, g.leaf_area) AS leaf_area,
       coalesce(s.number_of_samples, g.number_of_samples) AS number_of_samples, note
FROM growth g FULL JOIN sample_summaries s USING (treatment_number, date_of_measurement)
