WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY farm_id, sensor_type ORDER BY reading_ts, src_row)
        - row_number() OVER (
            PARTITION BY farm_id, sensor_type, reading_value ORDER BY reading_ts, src_row
        ) AS run
    FROM clean_readings
    WHERE sensor_type IN ('SoilMoisture', 'Temperature') AND farm_id IS NOT NULL
)
SELECT
    first(src_row ORDER BY reading_ts, src_row) AS first_src_row,
    farm_id, sensor_type,
    min(reading_ts) AS first_ts,
    max(reading_ts) AS last_ts,
    count(*) AS readings,
    reading_value
FROM numbered
GROUP BY farm_id, sensor_type, reading_value, run
HAVING count(*) >= 5
