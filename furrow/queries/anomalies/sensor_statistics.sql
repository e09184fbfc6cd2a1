SELECT
    farm_id, sensor_type,
    count(*) AS readings,
    avg(reading_value) AS mean_value,
    stddev_samp(reading_value) AS std_value,
    min(reading_value) AS min_value,
    quantile_cont(reading_value, 0.25) AS q1,
    quantile_cont(reading_value, 0.5) AS median_value,
    quantile_cont(reading_value, 0.75) AS q3,
    max(reading_value) AS max_value
FROM finite_readings
GROUP BY ALL
