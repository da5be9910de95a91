-- uses: series, directives
SELECT * REPLACE (value / coalesce(factor, 1) AS value) FROM series JOIN directives USING (valuetype_id) WHERE usable
