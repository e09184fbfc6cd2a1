WITH tests AS (
    SELECT
        p.farm_id,
        p.reading_id IS NOT NULL AND p.farm_id IS NOT NULL AND p.sensor_type IS NOT NULL
            AND raw.reading_value NOT IN (FROM missing_tokens)
            AND raw.reading_ts NOT IN (FROM missing_tokens) AS is_complete,
        src_row = min(src_row) OVER (PARTITION BY p.reading_id) AS is_first,
        p.farm_id IN (SELECT farm_id FROM clean_farms) AND l.unit_name IS NOT NULL AS is_consistent,
        p.reading_ts IS NOT NULL AND isfinite(p.reading_value)
            AND coalesce(p.reading_value >= min_value OR isnan(min_value), true)
            AND coalesce(p.reading_value <= max_value OR isnan(max_value), true) AS is_valid,
        received_at BETWEEN p.reading_ts AND p.reading_ts + INTERVAL 60 MINUTE AS is_timely
    FROM parse_readings p
    JOIN sensor_readings raw USING (src_row)
    LEFT JOIN sensor_limits l ON l.sensor_type = p.sensor_type
)
SELECT
    farm_id,
    count(*) AS row_count,
    count(*) FILTER (is_complete) / count(*) AS completeness,
    count(*) FILTER (is_first) / count(*) AS uniqueness,
    count(*) FILTER (is_consistent) / count(*) AS consistency,
    count(*) FILTER (is_valid) / count(*) AS validity,
    count(*) FILTER (is_timely) / count(*) AS timeliness
FROM tests
GROUP BY farm_id
