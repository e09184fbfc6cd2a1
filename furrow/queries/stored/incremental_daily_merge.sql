WITH in_load_order AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY load_no, src_row) AS src_row)
    FROM (
        SELECT *, 1 + (received_at >= '2023-05-01')::INT + (received_at >= '2023-06-01')::INT
            AS load_no
        FROM sensor_readings
    )
)
FROM (
    WITH sensor_readings AS (FROM in_load_order), last_loads AS (
        SELECT r.farm_id, r.reading_ts::DATE AS date, r.sensor_type, max(load_no) AS last_load
        FROM {{clean_readings}} r
        JOIN in_load_order USING (src_row)
        GROUP BY ALL
    )
    FROM {{daily_metrics}} JOIN last_loads USING (farm_id, date, sensor_type)
)
