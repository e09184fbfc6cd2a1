-- The daily soil and temperature rows with a finite mean.
SELECT farm_id, date, sensor_type, region, crop_type, reading_value_mean AS mean
FROM daily_metrics
WHERE sensor_type IN ('SoilMoisture', 'Temperature') AND isfinite(reading_value_mean)
