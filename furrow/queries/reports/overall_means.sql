SELECT sensor_type, round_even(100 * nullif(coalesce(
    sum(reading_value_mean) FILTER (isinf(reading_value_mean)),
    sum(TRY_CAST(reading_value_mean AS DECIMAL(38, 6)))::DOUBLE / count(*)
), 'nan'), 0) / 100 AS avg_value
FROM daily_metrics
WHERE reading_value_mean IS NOT NULL
GROUP BY sensor_type
