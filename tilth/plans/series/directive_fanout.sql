-- uses: converted
SELECT dataset_id, time, site, level, position, variable, value FROM converted
