WITH outcomes AS (
    SELECT
        raw.received_at::DATE AS load_date,
        CASE
            WHEN p.sensor_type IS NULL THEN 'missing'
            WHEN raw.sensor_type = 'SoilM' THEN 'alias_fixed'
            ELSE 'ok'
        END AS sensor_type,
        CASE
            WHEN coalesce(raw.reading_value, '') IN (FROM missing_tokens) THEN 'missing'
            WHEN p.reading_value IS NULL THEN 'failed'
            ELSE 'ok'
        END AS reading_value,
        CASE
            WHEN coalesce(raw.reading_ts, '') IN (FROM missing_tokens) THEN 'missing'
            WHEN p.reading_ts IS NULL THEN 'failed'
            WHEN contains(raw.reading_ts, '20023') THEN 'year_repaired'
            WHEN regexp_matches(raw.reading_ts, '^\D|\D$') THEN 'stripped'
            ELSE 'ok'
        END AS reading_ts
    FROM sensor_readings raw
    JOIN parse_readings p USING (src_row)
)
SELECT load_date, column_name, outcome, count(*) AS cells
FROM outcomes UNPIVOT (outcome FOR column_name IN (sensor_type, reading_value, reading_ts))
GROUP BY ALL
