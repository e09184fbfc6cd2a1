WITH judged AS (
    SELECT p.src_row, CASE
        WHEN p.src_row > min(p.src_row) OVER (PARTITION BY reading_id) THEN 'duplicate'
        WHEN reading_value IS NULL THEN 'bad_value'
        WHEN reading_ts IS NULL THEN 'bad_time'
        WHEN p.farm_id IS NULL THEN 'no_farm_id'
        WHEN f.farm_id IS NULL THEN 'unknown_farm'
        WHEN sensor_type IS NULL THEN 'no_sensor_type'
        WHEN region IS NULL OR crop_type IS NULL THEN 'incomplete_farm'
    END AS reason
    FROM parse_readings p
    LEFT JOIN clean_farms f ON f.farm_id = p.farm_id
)
SELECT * EXCLUDE (received_at)
FROM sensor_readings
JOIN judged USING (src_row)
WHERE reason IS NOT NULL
