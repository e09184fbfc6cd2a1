WITH possible_rows AS (
    FROM sensor_readings
    SEMI JOIN clean_readings USING (src_row)
    ANTI JOIN range_violations USING (src_row)
), corrected AS (
    WITH sensor_readings AS (FROM possible_rows) FROM {{low_moisture_alerts}}
)
SELECT CASE WHEN o.farm_id IS NULL THEN 'insert' ELSE 'update' END AS change_type, n.*
FROM (FROM corrected EXCEPT FROM low_moisture_alerts) n
LEFT JOIN low_moisture_alerts o ON o.farm_id = n.farm_id AND o.start_date = n.start_date
UNION ALL
SELECT 'delete', * FROM low_moisture_alerts ANTI JOIN corrected USING (farm_id, start_date)
