-- uses: series
SELECT valuetype_id, site, level, date, count(*) FILTER (NOT late) AS n_rows, count(*) FILTER (late) AS n_late,
       avg(value) FILTER (NOT late) AS v_mean, min(value) FILTER (NOT late) AS v_min,
       max(value) FILTER (NOT late) AS v_max, coalesce(sum(value) FILTER (NOT late), 0) AS v_sum
FROM (SELECT *, stored_at >= (date + 3)::TIMESTAMP AS late FROM series)
WHERE site IS NOT NULL AND valuetype_id IS NOT NULL
GROUP BY valuetype_id, site, level, date
