-- uses: weather, daily_values
WITH cells AS (
    SELECT weather_station_id AS site, weather_date AS date, variable, old_value, true AS listed
    FROM weather UNPIVOT INCLUDE NULLS (
        old_value FOR variable IN (COLUMNS(* EXCLUDE (weather_station_id, weather_date, note)))
    )
)
SELECT valuetype_id, position, variable, site, level, date, old_value, value AS new_value,
       CASE WHEN listed IS NULL THEN 'new_row' WHEN old_value IS NULL THEN 'fill'
            WHEN abs(old_value - value) > 0.000001 THEN 'conflict' END AS change
FROM daily_values LEFT JOIN cells USING (site, date, variable)
WHERE value IS NOT NULL AND change IS NOT NULL AND variable IN (
    't_min', 't_max', 't_mean', 'rain', 'humidity', 'radiation', 'wind_run', 'wind_max', 'evaporation'
)
