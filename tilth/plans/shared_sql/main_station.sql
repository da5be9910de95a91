-- uses: stored, described
SELECT *, time::DATE AS date, epoch_us(time) - epoch_us(time::DATE::TIMESTAMP) AS time_us
FROM stored JOIN described USING (dataset_id)
WHERE site = 1 AND time::DATE BETWEEN '2026-03-05' AND '2026-05-27'
