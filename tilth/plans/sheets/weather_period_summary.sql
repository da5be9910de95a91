-- uses: station_days
SELECT ['station_month', 'station', 'month', 'all'][grouping(weather_station_id, month) + 1] AS scope,
       weather_station_id, month, count(*) AS n_days, min(t_min) AS t_min_low, max(t_max) AS t_max_high,
       avg(t_mean) AS t_mean, avg(rain) AS rain_per_day, count(*) FILTER (rain > 0) AS rain_days,
       count(*) FILTER (rain IS NULL) AS rain_missing
FROM (SELECT *, date_trunc('month', weather_date)::DATE AS month FROM station_days)
GROUP BY CUBE (weather_station_id, month)
