-- uses: series
SELECT dataset_id, time, value FROM series WHERE project_id = 7 AND date BETWEEN '2026-03-05' AND '2026-05-27'
