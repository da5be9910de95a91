-- uses: weather_offers
SELECT * EXCLUDE (offers) REPLACE (
    coalesce(t_min, [o.value FOR o IN offers IF o.variable = 't_min'][1]) AS t_min,
    coalesce(t_max, [o.value FOR o IN offers IF o.variable = 't_max'][1]) AS t_max,
    coalesce(t_mean, [o.value FOR o IN offers IF o.variable = 't_mean'][1]) AS t_mean,
    coalesce(rain, [o.value FOR o IN offers IF o.variable = 'rain'][1]) AS rain,
    coalesce(humidity, [o.value FOR o IN offers IF o.variable = 'humidity'][1]) AS humidity,
    coalesce(radiation, [o.value FOR o IN offers IF o.variable = 'radiation'][1]) AS radiation,
    coalesce(wind_run, [o.value FOR o IN offers IF o.variable = 'wind_run'][1]) AS wind_run,
    coalesce(wind_max, [o.value FOR o IN offers IF o.variable = 'wind_max'][1]) AS wind_max,
    coalesce(evaporation, [o.value FOR o IN offers IF o.variable = 'evaporation'][1]) AS evaporation
)
FROM weather_offers
