SELECT
    farm_id, sensor_type,
    reading_ts AS gap_start,
    lead(reading_ts) OVER (PARTITION BY farm_id, sensor_type ORDER BY reading_ts) AS gap_end,
    date_diff('minute', gap_start, gap_end) AS gap_minutes,
    (gap_end::DATE - gap_start::DATE - 1)::INT AS empty_days
FROM clean_readings
WHERE farm_id IS NOT NULL AND sensor_type IS NOT NULL
QUALIFY gap_minutes > 48 * 60
