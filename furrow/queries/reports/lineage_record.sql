SELECT * FROM (VALUES
    ('run_name', 'nightly'),
    ('version', '1.0.0'),
    ('execution_timestamp', '2023-06-26T00:00:00'),
    ('data_sources.0.name', 'farms.csv'),
    ('data_sources.0.rows_loaded', (SELECT count(*)::VARCHAR FROM farms)),
    ('data_sources.1.name', 'sensor_readings.csv'),
    ('data_sources.1.rows_loaded', (SELECT count(*)::VARCHAR FROM sensor_readings)),
    ('transformations_applied.0', 'Data Cleaning and Standardization'),
    ('transformations_applied.1', 'Daily aggregation by farm and sensor type'),
    ('transformations_applied.2', 'Low moisture alert detection')
) AS leaves (path, value)
UNION ALL
SELECT
    'data_sources.0.columns.' || unnest(range(6)),
    unnest(['farm_id', 'region', 'crop_type', 'area_hectares', 'owner_name', 'start_date'])
UNION ALL
SELECT
    'data_sources.1.columns.' || unnest(range(5)),
    unnest(['reading_id', 'farm_id', 'sensor_type', 'reading_value', 'reading_ts'])
UNION ALL
SELECT 'quality_checks.0.' || name, value
FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM quality_report) ON COLUMNS(*))
