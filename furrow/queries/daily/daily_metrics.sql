WITH unrounded AS (
    SELECT
        farm_id, date, sensor_type, region, crop_type,
        coalesce(
            sum(reading_value) FILTER (isinf(reading_value)),
            sum(TRY_CAST(reading_value AS DECIMAL(38, 6)))::DOUBLE / count(*)
        ) AS mean,
        min(reading_value) AS low,
        max(reading_value) AS high,
        stddev_samp(reading_value) FILTER (isfinite(reading_value)) AS std,
        count(*) AS n
    FROM enrich_readings
    WHERE farm_id IS NOT NULL AND sensor_type IS NOT NULL
        AND region IS NOT NULL AND crop_type IS NOT NULL
    GROUP BY ALL
)
SELECT
    farm_id, date, sensor_type, region, crop_type,
    round_even(nullif(mean, 'nan') * 100, 0) / 100 AS reading_value_mean,
    round_even(low * 100, 0) / 100 AS reading_value_min,
    round_even(high * 100, 0) / 100 AS reading_value_max,
    CASE WHEN isfinite(mean) THEN round_even(std * 100, 0) / 100 END AS reading_value_std,
    n AS reading_value_count
FROM unrounded
