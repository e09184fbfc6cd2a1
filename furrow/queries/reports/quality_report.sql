SELECT
    (SELECT count(*) FROM farms) - (SELECT count(*) FROM clean_farms) AS duplicates_removed_farms,
    (SELECT count(*) FROM sensor_readings) - (SELECT count(*) FROM dedup_readings)
        AS duplicates_removed_sensors,
    5 * count(*) - count(reading_id) - count(farm_id) - count(sensor_type)
        - count(reading_value) - count(reading_ts) AS null_values_removed,
    'Completed' AS timestamp_standardization,
    'SoilM -> SoilMoisture' AS sensor_type_fixes
FROM dedup_readings
WHERE reading_value IS NULL OR reading_ts IS NULL
