WITH early_rows AS (
    FROM sensor_readings WHERE received_at < '2023-05-15'
), old_alerts AS (
    WITH sensor_readings AS (FROM early_rows) FROM {{low_moisture_alerts}}
)
SELECT CASE WHEN o.farm_id IS NULL THEN 'insert' ELSE 'update' END AS change_type, n.*
FROM (FROM low_moisture_alerts EXCEPT FROM old_alerts) n
LEFT JOIN old_alerts o ON o.farm_id = n.farm_id AND o.start_date = n.start_date
UNION ALL
SELECT 'delete', * FROM old_alerts ANTI JOIN low_moisture_alerts USING (farm_id, start_date)
