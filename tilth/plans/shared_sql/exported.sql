-- uses: converted, daily_values
SELECT * FROM daily_values
UNION ALL
SELECT valuetype_id, position, variable, site, level, date, (time_us // 1000000)::INTEGER, value
FROM converted WHERE aggregation IS NULL AND site IS NOT NULL
