-- uses: current_readings
WITH RECURSIVE clipped AS (
    SELECT dataset_id, count(*) AS total, 0 AS rounds, list(value) AS kept FROM current_readings GROUP BY dataset_id
    UNION ALL
    SELECT dataset_id, total, rounds + 1, fewer
    FROM (
        SELECT *, [v FOR v IN kept IF abs(v - mean) <= 3 * stdev * (1 + 1e-9)] AS fewer
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS stdev FROM clipped)
        WHERE list_min(kept) < list_max(kept)
    )
    WHERE len(fewer) < len(kept)
)
SELECT dataset_id, len(kept) AS n_kept, total - len(kept) AS n_removed, rounds, list_avg(kept) AS mean,
       list_stddev_samp(kept) AS stdev, list_min(kept) AS low, list_max(kept) AS high
FROM clipped QUALIFY rounds = max(rounds) OVER (PARTITION BY dataset_id)
