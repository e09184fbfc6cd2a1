WITH senders AS (
    SELECT date_trunc('week', received_at)::DATE AS week_start, farm_id, count(*) AS n
    FROM sensor_readings
    WHERE farm_id NOT IN (FROM missing_tokens)
    GROUP BY ALL
)
SELECT
    week_start, farm_id,
    sum(n) OVER (PARTITION BY week_start)::BIGINT AS week_rows,
    n AS rows_estimate
FROM senders
QUALIFY 100 * n >= week_rows
