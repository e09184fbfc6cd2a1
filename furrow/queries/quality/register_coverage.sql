WITH activity AS (
    SELECT farm_id, count(*) AS n, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
    FROM clean_readings
    GROUP BY farm_id
)
SELECT
    farm_id,
    CASE
        WHEN f.src_row IS NULL THEN 'unregistered'
        WHEN n IS NULL THEN 'silent'
        WHEN last_ts + INTERVAL 72 HOUR < (SELECT max(received_at) FROM sensor_readings)
            THEN 'stale'
        ELSE 'reporting'
    END AS status,
    coalesce(n, 0) AS readings,
    first_ts, last_ts
FROM activity
FULL JOIN clean_farms f USING (farm_id)
WHERE farm_id IS NOT NULL
