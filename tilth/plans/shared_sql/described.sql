SELECT dataset_id, project_id, site_id AS site, valuetype_id, if(isfinite(level), level, NULL) AS level FROM datasets
