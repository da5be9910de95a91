SELECT dataset_id, time, value FROM records WHERE isfinite(value)
QUALIFY row_number() OVER (PARTITION BY dataset_id, time ORDER BY stored_at DESC, value DESC) = 1
