-- uses: described
SELECT * RENAME (site AS site_id) FROM described WHERE valuetype_id = 10 AND project_id = 7
