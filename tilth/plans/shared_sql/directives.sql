WITH grammar AS (
    SELECT *, '(?m)STDVAR:[\s\v]*([^*\n,]+)(?:\*(\d+(?:\.\d+)?))?(?:,[\s\v]*([^\s\v]+))?[\s\v]*$' AS pattern
    FROM valuetypes
), matches AS (
    SELECT valuetype_id,
           generate_subscripts(regexp_extract_all(comment, pattern, 1), 1)::INTEGER AS position,
           regexp_replace(unnest(regexp_extract_all(comment, pattern, 1)), '^[\s\v]+|[\s\v]+$', '', 'g') AS variable,
           try_cast(unnest(regexp_extract_all(comment, pattern, 2)) AS DOUBLE) AS factor,
           unnest(regexp_extract_all(comment, pattern, 3)) AS word
    FROM grammar
)
SELECT * EXCLUDE (word), nullif(word, '') AS aggregation,
       factor IS DISTINCT FROM 0 AND coalesce(word, '') IN (
           '', 'mean', 'min', 'max', 'median', 'sum', 'prod', 'std', 'var', 'sem', 'count', 'nunique', 'size',
           'first', 'last'
       ) AS usable
FROM matches
