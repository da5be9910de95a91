-- uses: sample_summaries, current_readings, described
WITH spans AS (
    SELECT treatment_number, date_of_measurement AS from_date, lead(date_of_measurement) OVER w AS to_date,
           height AS from_height, lead(height) OVER w AS to_height
    FROM sample_summaries WHERE height IS NOT NULL
    WINDOW w AS (PARTITION BY treatment_number ORDER BY date_of_measurement)
    QUALIFY to_date IS NOT NULL
)
SELECT spans.*, (to_height - from_height) / (to_date - from_date) AS growth_per_day,
       count(value) AS n_readings, median(value) AS soil_temperature
FROM spans
LEFT JOIN (FROM current_readings JOIN described USING (dataset_id) WHERE valuetype_id = 11)
    ON site = treatment_number AND time::DATE >= from_date AND time::DATE < to_date
GROUP BY ALL
