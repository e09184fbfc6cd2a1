SELECT *, row_number() OVER (
    PARTITION BY region
    ORDER BY severity, consecutive_days DESC, avg_moisture, farm_id, start_date
) AS priority
FROM low_moisture_alerts
