-- The clean readings that name a farm and a type and have a finite value.
SELECT * FROM clean_readings
WHERE isfinite(reading_value) AND farm_id IS NOT NULL AND sensor_type IS NOT NULL
