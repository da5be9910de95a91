-- uses: series, described, logger_readings
SELECT 'store' AS source, valuetype_id, site, level, time, value FROM series
UNION ALL
SELECT 'download', valuetype_id, site, level, time, value FROM logger_readings JOIN described USING (dataset_id)
