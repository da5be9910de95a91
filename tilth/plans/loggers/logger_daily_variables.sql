-- uses: newest_readings as stored, series, daily_values
SELECT valuetype_id, position, variable, site, v.level, date, value, n_rows
FROM daily_values v
JOIN (SELECT valuetype_id, site, level, date, count(*) AS n_rows FROM series GROUP BY ALL) s
    USING (valuetype_id, site, date)
WHERE v.level IS NOT DISTINCT FROM s.level
