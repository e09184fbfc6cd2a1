SELECT
    (SELECT count(DISTINCT farm_id) FROM low_moisture_alerts) AS farms_with_alerts,
    (SELECT count(*) FROM low_moisture_alerts) AS alert_periods,
    (SELECT count(*) FROM low_moisture_alerts WHERE severity = 'CRITICAL') AS critical_alerts,
    (SELECT count(*) FROM low_moisture_alerts WHERE severity = 'WARNING') AS warning_alerts,
    region,
    alerts AS region_alerts
FROM alerts_by_region
WHERE position = 1
