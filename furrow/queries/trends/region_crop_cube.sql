SELECT
    sensor_type, d.region, d.crop_type,
    count(DISTINCT farm_id) AS farms,
    count(*) AS farm_days,
    avg(mean) AS avg_value,
    sum(mean * area_hectares) FILTER (area_hectares > 0)
        / sum(area_hectares) FILTER (area_hectares > 0) AS area_weighted_value
FROM finite_days d
JOIN clean_farms USING (farm_id)
GROUP BY sensor_type, CUBE (d.region, d.crop_type)
