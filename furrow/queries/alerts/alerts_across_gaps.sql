-- Each filled day joins the feed as if it were one more reading.
WITH with_estimates AS (
    FROM sensor_readings
    UNION ALL BY NAME
    SELECT
        'estimate ' || date || farm_id AS reading_id,
        farm_id,
        'SoilMoisture' AS sensor_type,
        (round_even(moisture * 100, 0) / 100)::VARCHAR AS reading_value,
        strftime(date, '%d/%m/%Y 12:00') AS reading_ts
    FROM daily_moisture_gap_fill
    ANTI JOIN daily_soil_moisture USING (farm_id, date)
), bridged AS (
    WITH sensor_readings AS (FROM with_estimates) FROM {{low_moisture_alerts}}
)
SELECT CASE WHEN o.farm_id IS NULL THEN 'insert' ELSE 'update' END AS change_type, n.*
FROM (FROM bridged EXCEPT FROM low_moisture_alerts) n
LEFT JOIN low_moisture_alerts o ON o.farm_id = n.farm_id AND o.start_date = n.start_date
UNION ALL
SELECT 'delete', * FROM low_moisture_alerts ANTI JOIN bridged USING (farm_id, start_date)
