-- uses: series
SELECT valuetype_id, site, level, date, count(*) AS n_rows, avg(value) AS mean,
       avg(value) FILTER (stored_at < '2026-05-01') AS old_mean,
       CASE count(*) FILTER (stored_at < '2026-05-01') WHEN 0 THEN 'added' WHEN count(*) THEN 'kept' ELSE 'revised' END
           AS status
FROM series WHERE site IS NOT NULL AND valuetype_id IS NOT NULL
GROUP BY ALL
