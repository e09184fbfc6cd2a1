WITH delays AS (
    SELECT
        date_trunc('week', received_at)::DATE AS week_start,
        date_sub('minute', r.reading_ts, received_at)::DOUBLE AS delay
    FROM clean_readings r
    JOIN sensor_readings USING (src_row)
)
SELECT
    week_start,
    count(*) AS readings,
    count(*) FILTER (delay < 0) AS future_dated,
    quantile_cont(delay, 0.5) AS p50_minutes,
    quantile_cont(delay, 0.9) AS p90_minutes,
    quantile_cont(delay, 0.99) AS p99_minutes
FROM delays
GROUP BY week_start
