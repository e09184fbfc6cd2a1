WITH settings AS (
    SELECT low_threshold, unnest([2, 3, 5, 7]) AS min_days
    FROM (SELECT unnest([20, 25, 30, 35, 40]) AS low_threshold)
), low_days AS (
    SELECT *, date - row_number() OVER (
        PARTITION BY low_threshold, min_days, farm_id ORDER BY date
    )::INT AS run
    FROM daily_soil_moisture
    JOIN settings ON reading_value_mean < low_threshold
), runs AS (
    SELECT
        low_threshold, min_days, farm_id, run,
        count(*) AS days,
        coalesce(
            sum(reading_value_mean) FILTER (isinf(reading_value_mean)),
            sum(TRY_CAST(reading_value_mean AS DECIMAL(38, 6)))::DOUBLE / count(*)
        ) AS mean
    FROM low_days
    GROUP BY low_threshold, min_days, farm_id, run
    HAVING count(*) >= min_days
)
SELECT
    low_threshold, min_days,
    count(farm_id) AS alerts,
    count(*) FILTER (mean < 20) AS critical_alerts,
    count(DISTINCT farm_id) AS farms_with_alerts,
    coalesce(sum(days), 0)::BIGINT AS alert_days
FROM settings
LEFT JOIN runs USING (low_threshold, min_days)
GROUP BY ALL
