WITH with_crops AS (
    SELECT
        farm_id, region,
        CASE WHEN count(*) OVER (PARTITION BY region, crop_type) >= 5 THEN crop_type END AS crop
    FROM (SELECT DISTINCT farm_id, region, crop_type FROM daily_metrics)
), with_regions AS (
    SELECT
        farm_id, crop,
        CASE WHEN count(*) OVER (PARTITION BY region, crop) >= 5 THEN region END AS area
    FROM with_crops
), published AS (
    SELECT * FROM with_regions QUALIFY count(*) OVER (PARTITION BY area, crop) >= 5
)
SELECT
    sha256('trial-release:' || farm_id) AS farm_key,
    date, sensor_type, area AS region, crop AS crop_type,
    reading_value_mean, reading_value_min, reading_value_max, reading_value_count
FROM daily_metrics
JOIN published USING (farm_id)
