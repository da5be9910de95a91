-- uses: weather_offers
SELECT * EXCLUDE (offers) REPLACE (
    coalesce([o.value FOR o IN offers IF o.variable = 't_min'][-1], t_min) AS t_min,
    coalesce([o.value FOR o IN offers IF o.variable = 't_max'][-1], t_max) AS t_max,
    coalesce([o.value FOR o IN offers IF o.variable = 't_mean'][-1], t_mean) AS t_mean,
    coalesce([o.value FOR o IN offers IF o.variable = 'rain'][-1], rain) AS rain,
    coalesce([o.value FOR o IN offers IF o.variable = 'humidity'][-1], humidity) AS humidity,
    coalesce([o.value FOR o IN offers IF o.variable = 'radiation'][-1], radiation) AS radiation,
    coalesce([o.value FOR o IN offers IF o.variable = 'wind_run'][-1], wind_run) AS wind_run,
    coalesce([o.value FOR o IN offers IF o.variable = 'wind_max'][-1], wind_max) AS wind_max,
    coalesce([o.value FOR o IN offers IF o.variable = 'evaporation'][-1], evaporation) AS evaporation
)
FROM weather_offers
