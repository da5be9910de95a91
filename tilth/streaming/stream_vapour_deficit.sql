-- uses: series
SELECT t.site, t.time, t.value / 10 AS temperature, h.value AS humidity,
       0.6108 * exp(17.27 * temperature / (temperature + 237.3)) * (1 - humidity / 100) AS vpd_kpa
FROM series t JOIN series h
    ON t.site = h.site AND h.time BETWEEN t.time - INTERVAL 60 SECONDS AND t.time + INTERVAL 60 SECONDS
WHERE t.valuetype_id = 1 AND t.value BETWEEN -600 AND 600 AND h.valuetype_id = 3 AND h.value BETWEEN 0 AND 100
