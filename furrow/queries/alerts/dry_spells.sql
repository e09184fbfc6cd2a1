WITH spells AS (
    SELECT
        farm_id, run_id,
        min(date) AS start_date,
        max(date) AS end_date,
        count(*) AS consecutive_days,
        coalesce(
            sum(reading_value_mean) FILTER (isinf(reading_value_mean)),
            sum(TRY_CAST(reading_value_mean AS DECIMAL(38, 6)))::DOUBLE / count(*)
        ) AS mean_moisture
    FROM low_moisture_days
    GROUP BY ALL
)
SELECT
    s.*,
    consecutive_days >= 3 AS qualifies,
    CASE
        WHEN d.date IS NULL THEN 'open' WHEN d.date = end_date + 1 THEN 'recovered' ELSE 'no_data'
    END AS ending
FROM spells s
ASOF LEFT JOIN daily_soil_moisture d ON s.farm_id = d.farm_id AND s.end_date < d.date
