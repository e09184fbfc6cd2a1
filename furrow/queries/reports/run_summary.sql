SELECT
    1 AS position, 'sources' AS section, 'farms_loaded' AS metric, count(*)::DOUBLE AS value,
    NULL::VARCHAR AS detail
FROM farms
UNION ALL SELECT 2, 'sources', 'readings_loaded', count(*), NULL FROM sensor_readings
UNION ALL SELECT 3, 'quality', 'duplicates_removed_farms', duplicates_removed_farms, NULL
    FROM quality_report
UNION ALL SELECT 4, 'quality', 'duplicates_removed_sensors', duplicates_removed_sensors, NULL
    FROM quality_report
UNION ALL SELECT 5, 'quality', 'null_values_removed', null_values_removed, NULL FROM quality_report
UNION ALL SELECT 6, 'insights', 'farms_with_alerts', farms_with_alerts, NULL FROM alert_counts
UNION ALL SELECT 7, 'insights', 'alert_periods', alert_periods, NULL FROM alert_counts
UNION ALL SELECT 8, 'insights', 'critical_alerts', critical_alerts, NULL FROM alert_counts
UNION ALL SELECT 9, 'insights', 'warning_alerts', warning_alerts, NULL FROM alert_counts
UNION ALL SELECT 10, 'insights', 'most_affected_region', region_alerts, region FROM alert_counts
UNION ALL SELECT 11, 'insights', 'avg_soil_moisture', avg_value, NULL
    FROM overall_means WHERE sensor_type = 'SoilMoisture'
UNION ALL SELECT 12, 'insights', 'avg_temperature', avg_value, NULL
    FROM overall_means WHERE sensor_type = 'Temperature'
