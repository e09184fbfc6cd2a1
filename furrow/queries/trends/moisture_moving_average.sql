SELECT
    farm_id, date,
    mean AS reading_value_mean,
    count(*) OVER past AS window_days,
    avg(mean) OVER past AS moving_mean,
    min(mean) OVER past AS moving_min,
    count(*) FILTER (mean < 30) OVER past AS low_days
FROM finite_days
WHERE sensor_type = 'SoilMoisture'
WINDOW past AS (PARTITION BY farm_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
