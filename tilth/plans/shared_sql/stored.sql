SELECT dataset_id, time, if(isfinite(value), value, NULL) AS value, stored_at FROM records
