-- uses: series
SELECT dataset_id, valuetype_id, site, level, date, time_us, value FROM series
