-- uses: stored
SELECT dataset_id, project_id, site_id, valuetype_id,
       CASE WHEN count(d.dataset_id) = 0 THEN 'unknown' WHEN count(time) = 0 THEN 'empty' ELSE 'ok' END AS status,
       count(time) AS n_rows, count(value) AS n_values, count(DISTINCT time) AS n_times,
       count(DISTINCT time::DATE) AS n_days, count(*) FILTER (stored_at > time + INTERVAL 48 HOURS) AS n_late,
       min(time) AS first_time, max(time) AS last_time
FROM datasets d FULL JOIN stored USING (dataset_id)
GROUP BY ALL
