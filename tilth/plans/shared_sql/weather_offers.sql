-- uses: weather, exported
-- The rows after one join per directive, each with the values offered to it in directive order.
WITH RECURSIVE incoming AS (
    SELECT *, dense_rank() OVER (ORDER BY valuetype_id, position) AS step FROM exported
    WHERE variable IN (
        't_min', 't_max', 't_mean', 'rain', 'humidity', 'radiation', 'wind_run', 'wind_max', 'evaporation'
    )
), new_keys AS (
    SELECT site AS weather_station_id, date AS weather_date FROM incoming
    EXCEPT SELECT weather_station_id, weather_date FROM weather
), joined AS (
    SELECT *, 0 AS step, []::STRUCT(variable VARCHAR, value DOUBLE)[] AS offers
    FROM (FROM weather UNION ALL BY NAME FROM new_keys)
    UNION ALL
    SELECT j.* REPLACE (
        j.step + 1 AS step,
        if(value IS NULL, offers, list_append(offers, {variable: variable, value: value})) AS offers
    )
    FROM joined j LEFT JOIN incoming i ON i.step = j.step + 1 AND site = weather_station_id AND date = weather_date
    WHERE j.step < (SELECT max(step) FROM incoming)
)
SELECT * EXCLUDE (step) FROM joined QUALIFY step = max(step) OVER ()
