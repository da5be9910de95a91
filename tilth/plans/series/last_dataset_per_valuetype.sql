-- uses: series
SELECT site, valuetype_id, dataset_id, level, time, value FROM series
WHERE site IS NOT NULL AND valuetype_id IS NOT NULL AND date BETWEEN '2026-03-05' AND '2026-05-27'
QUALIFY dataset_id = max(dataset_id) OVER (PARTITION BY site, valuetype_id)
