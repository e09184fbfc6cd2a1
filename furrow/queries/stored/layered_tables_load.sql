WITH layers AS (
    SELECT 'raw' AS layer, received_at::DATE AS date, farm_id FROM sensor_readings
    UNION ALL SELECT 'cleansed', reading_ts::DATE, farm_id FROM clean_readings
    UNION ALL SELECT 'curated', date, farm_id FROM daily_metrics
)
SELECT layer, date, count(*) AS row_count, count(DISTINCT farm_id) AS farms FROM layers GROUP BY ALL
