WITH temperatures AS (
    SELECT farm_id, reading_ts AS taken, arg_max(reading_value, src_row) AS degrees
    FROM clean_readings
    WHERE sensor_type = 'Temperature'
    GROUP BY ALL
)
SELECT
    src_row, s.farm_id, reading_ts,
    reading_value AS moisture,
    CASE WHEN reading_ts <= taken + INTERVAL 24 HOUR THEN degrees END AS temperature,
    CASE WHEN reading_ts <= taken + INTERVAL 24 HOUR THEN taken END AS temperature_ts
FROM clean_readings s
ASOF LEFT JOIN temperatures t ON s.farm_id = t.farm_id AND reading_ts >= taken
WHERE sensor_type = 'SoilMoisture' AND s.farm_id IS NOT NULL
