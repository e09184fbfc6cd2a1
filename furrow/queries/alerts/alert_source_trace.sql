SELECT
    r.src_row, r.farm_id, a.start_date, r.reading_id, r.reading_value, r.reading_ts,
    raw.sensor_type AS raw_sensor_type,
    raw.reading_value AS raw_value,
    raw.reading_ts AS raw_ts
FROM clean_readings r
JOIN low_moisture_alerts a
    ON a.farm_id = r.farm_id AND r.reading_ts::DATE BETWEEN a.start_date AND a.end_date
JOIN sensor_readings raw ON raw.src_row = r.src_row
WHERE r.sensor_type = 'SoilMoisture'
