WITH final_register AS (
    SELECT 0 AS src_row, COLUMNS(*)::VARCHAR FROM farm_register_upsert
), restated AS (
    WITH farms AS (FROM final_register) FROM {{daily_metrics}}
)
SELECT CASE WHEN o.farm_id IS NULL THEN 'insert' ELSE 'update' END AS change_type, n.*
FROM (FROM restated EXCEPT FROM daily_metrics) n
LEFT JOIN daily_metrics o
    ON o.farm_id = n.farm_id AND o.date = n.date AND o.sensor_type = n.sensor_type
WHERE (n.region, n.crop_type) IS DISTINCT FROM (o.region, o.crop_type)
UNION ALL
SELECT 'delete', * FROM daily_metrics ANTI JOIN restated USING (farm_id, date, sensor_type)
