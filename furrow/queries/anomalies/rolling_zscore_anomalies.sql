SELECT
    src_row, farm_id, sensor_type, reading_ts, reading_value,
    count(*) OVER past AS baseline_count,
    (reading_value - avg(reading_value) OVER past) / stddev_samp(reading_value) OVER past AS z_score
FROM finite_readings
WINDOW past AS (
    PARTITION BY farm_id, sensor_type ORDER BY reading_ts::DATE
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_count >= 10
    AND min(reading_value) OVER past < max(reading_value) OVER past
    AND abs(z_score) > 3
