-- uses: series, weather
WITH days AS (
    SELECT site AS weather_station_id, date AS weather_date,
           min(value) FILTER (valuetype_id = 1) / 10 AS low, max(value) FILTER (valuetype_id = 1) / 10 AS high,
           sum(coalesce(value, 0)) FILTER (valuetype_id = 2) AS fallen
    FROM series WHERE valuetype_id IN (1, 2) AND site IS NOT NULL GROUP BY site, date
)
SELECT weather_station_id, weather_date, coalesce(low, t_min) AS t_min, coalesce(high, t_max) AS t_max, t_mean,
       coalesce(fallen, rain) AS rain, humidity, radiation, wind_run, wind_max, evaporation, note
FROM weather FULL JOIN days USING (weather_station_id, weather_date)
