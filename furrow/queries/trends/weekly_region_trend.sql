WITH weeks AS (
    SELECT
        region, sensor_type,
        date_trunc('week', date)::DATE AS week_start,
        count(*) AS farm_days,
        avg(mean) AS avg_value
    FROM finite_days
    GROUP BY ALL
)
SELECT w.*, w.avg_value - p.avg_value AS weekly_change
FROM weeks w
LEFT JOIN weeks p
    ON p.region = w.region AND p.sensor_type = w.sensor_type AND p.week_start = w.week_start - 7
