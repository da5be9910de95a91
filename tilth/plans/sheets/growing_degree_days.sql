-- uses: station_days
WITH calendar AS (
    SELECT weather_station_id,
           unnest(generate_series(min(weather_date), max(weather_date), INTERVAL 1 DAY))::DATE AS weather_date
    FROM station_days GROUP BY weather_station_id
), days AS (
    SELECT *, if(t_min + t_max IS NULL, NULL, greatest((t_min + t_max) / 2 - 5, 0)) AS gdd
    FROM calendar LEFT JOIN station_days USING (weather_station_id, weather_date)
)
SELECT weather_station_id, weather_date, gdd, sum(coalesce(gdd, 0)) OVER w AS gdd_total,
       sum(coalesce(rain, 0)) OVER w AS rain_total, count(*) FILTER (gdd IS NULL) OVER w AS days_missing
FROM days WINDOW w AS (PARTITION BY weather_station_id ORDER BY weather_date)
