WITH farm_rules AS (
    SELECT f.farm_id, r.* EXCLUDE (crop_type)
    FROM clean_farms f
    JOIN alert_rules r ON r.crop_type = f.crop_type OR r.crop_type IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY f.farm_id, rule_set ORDER BY r.crop_type IS NULL, rule_id DESC
    ) = 1
), low_days AS (
    SELECT *, date - row_number() OVER (PARTITION BY rule_set, farm_id ORDER BY date)::INT AS run
    FROM daily_soil_moisture
    JOIN farm_rules USING (farm_id)
    WHERE reading_value_mean < low_threshold AND NOT isnan(low_threshold)
), runs AS (
    SELECT
        rule_set, rule_id, farm_id, run, region, crop_type, min_days, critical_threshold,
        min(date) AS start_date,
        max(date) AS end_date,
        count(*) AS consecutive_days,
        coalesce(
            sum(reading_value_mean) FILTER (isinf(reading_value_mean)),
            sum(TRY_CAST(reading_value_mean AS DECIMAL(38, 6)))::DOUBLE / count(*)
        ) AS mean
    FROM low_days
    GROUP BY ALL
)
SELECT
    rule_set, rule_id, farm_id, start_date, end_date, consecutive_days,
    round_even(mean * 100, 0) / 100 AS avg_moisture,
    region, crop_type,
    CASE
        WHEN mean < critical_threshold AND NOT isnan(critical_threshold) THEN 'CRITICAL'
        ELSE 'WARNING'
    END AS severity
FROM runs
WHERE consecutive_days >= min_days
