WITH days AS (
    SELECT
        farm_id, region, crop_type,
        count(*) AS observed_days,
        count(*) FILTER (reading_value_mean < 30) AS low_days
    FROM daily_soil_moisture
    GROUP BY ALL
)
SELECT
    d.*,
    low_days >= 3 AS candidate,
    coalesce(max(consecutive_days), 0) AS longest_run,
    count(*) FILTER (qualifies) AS alerts
FROM days d
LEFT JOIN dry_spells s ON d.farm_id = s.farm_id
GROUP BY ALL
