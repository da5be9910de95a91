-- uses: series
WITH vectors AS (
    SELECT site, level, date, count(angle) AS n_values, avg(sin(angle)) AS s, avg(cos(angle)) AS c
    FROM (SELECT *, if(value BETWEEN 0 AND 360, radians(value), NULL) AS angle FROM series)
    WHERE valuetype_id = 6 AND site IS NOT NULL GROUP BY ALL
)
SELECT site, level, date, n_values,
       if(round(sqrt(s * s + c * c), 6) > 0, round((degrees(atan2(s, c)) + 360) % 360, 3) % 360, NULL) AS direction,
       round(sqrt(s * s + c * c), 6) AS steadiness
FROM vectors
