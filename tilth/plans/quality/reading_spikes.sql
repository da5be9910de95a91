-- uses: current_readings
WITH neighbourhoods AS (
    SELECT *, list(value) OVER (PARTITION BY dataset_id ORDER BY time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS near
    FROM current_readings
), centred AS (
    SELECT *, list_sort(near)[6] AS median FROM neighbourhoods WHERE len(near) = 11
), measured AS (
    SELECT dataset_id, time, value, median, list_sort([abs(v - median) FOR v IN near])[6] AS mad FROM centred
)
SELECT * FROM measured WHERE mad > 0 AND abs(value - median) > 5 * 1.4826::DOUBLE * mad
