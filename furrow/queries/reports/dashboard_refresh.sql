SELECT
    'moisture_by_region' AS panel, region AS label,
    row_number() OVER (ORDER BY region)::INT AS position, avg_moisture AS value, threshold
FROM moisture_by_region
UNION ALL
SELECT
    'temperature_trend', date::VARCHAR, row_number() OVER (ORDER BY date)::INT,
    avg_temperature, NULL
FROM temperature_trend
UNION ALL
SELECT 'severity_distribution', severity, position, alerts, NULL FROM severity_distribution
UNION ALL
SELECT 'readings_per_farm', farm_id, row_number() OVER (ORDER BY farm_id)::INT, readings, NULL
FROM first_farms_by_id
