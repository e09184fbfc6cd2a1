WITH soil AS (
    SELECT farm_id, date, region, mean FROM finite_days WHERE sensor_type = 'SoilMoisture'
), rises AS (
    SELECT
        d.farm_id, d.date, d.region, least(d.mean, n.mean) - greatest(p.mean, q.mean) AS rise
    FROM soil d
    JOIN soil n ON n.farm_id = d.farm_id AND n.date = d.date + 1
    JOIN soil p ON p.farm_id = d.farm_id AND p.date = d.date - 1
    JOIN soil q ON q.farm_id = d.farm_id AND q.date = d.date - 2
), region_rain AS (
    SELECT region, date, median(reading_value_mean) AS amount
    FROM daily_metrics
    WHERE sensor_type = 'Rainfall' AND isfinite(reading_value_mean)
    GROUP BY ALL
)
SELECT
    r.*,
    greatest(today.amount, yesterday.amount) AS rain,
    CASE
        WHEN rain >= 1 - 1e-9 THEN 'rain'
        WHEN today.amount IS NOT NULL AND yesterday.amount IS NOT NULL THEN 'likely_irrigation'
        ELSE 'unknown'
    END AS cause,
    a.farm_id IS NOT NULL AS ends_alert
FROM rises r
LEFT JOIN region_rain today ON today.region = r.region AND today.date = r.date
LEFT JOIN region_rain yesterday ON yesterday.region = r.region AND yesterday.date = r.date - 1
LEFT JOIN low_moisture_alerts a ON a.farm_id = r.farm_id AND a.end_date = r.date - 1
WHERE rise >= 5 - 1e-9
