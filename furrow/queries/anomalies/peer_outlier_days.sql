WITH centred AS (
    SELECT
        farm_id, date, sensor_type, region, reading_value_mean,
        count(*) OVER peer_group AS peers,
        median(reading_value_mean) OVER peer_group AS peer_median
    FROM daily_metrics
    WHERE isfinite(reading_value_mean)
    WINDOW peer_group AS (PARTITION BY region, date, sensor_type)
), spreads AS (
    SELECT *, median(abs(reading_value_mean - peer_median)) OVER peer_group AS spread
    FROM centred
    WINDOW peer_group AS (PARTITION BY region, date, sensor_type)
)
SELECT * EXCLUDE (spread), 0.6745 * (reading_value_mean - peer_median) / spread AS score
FROM spreads
WHERE peers >= 3 AND spread >= 0.001 AND abs(score) > 3.5
