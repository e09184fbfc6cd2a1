WITH days AS (
    SELECT
        a.farm_id, start_date, end_date, severity, date,
        reading_value_mean AS mean,
        sensor_type = 'SoilMoisture' AS is_soil,
        sensor_type = 'Temperature' AND isfinite(reading_value_mean) AS is_temperature,
        date <= end_date AS during
    FROM low_moisture_alerts a
    JOIN daily_metrics d ON d.farm_id = a.farm_id AND d.date >= a.start_date
)
SELECT
    farm_id, start_date, end_date, severity,
    first(date ORDER BY mean, date) FILTER (is_soil AND during) AS driest_date,
    count(*) FILTER (is_temperature AND during) AS temperature_days,
    avg(mean) FILTER (is_temperature AND during) AS avg_temperature,
    (min(date - end_date) FILTER (is_soil AND NOT during AND mean >= 30))::INT AS days_to_recovery
FROM days
GROUP BY ALL
