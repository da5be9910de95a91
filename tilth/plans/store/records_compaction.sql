-- uses: stored
SELECT *, count(*) OVER w AS n_rows, count(DISTINCT value) OVER w AS n_versions
FROM stored WINDOW w AS (PARTITION BY dataset_id, time)
QUALIFY row_number() OVER (PARTITION BY dataset_id, time ORDER BY value IS NULL, stored_at DESC, value DESC) = 1
