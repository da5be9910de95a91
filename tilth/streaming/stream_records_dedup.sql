-- uses: stored
SELECT DISTINCT dataset_id, time, value FROM stored
