SELECT
    d.region, d.date,
    count(*) AS reporting_farms,
    count(a.farm_id) AS farms_under_alert,
    count(*) FILTER (a.severity = 'CRITICAL') AS critical_farms,
    coalesce(sum(area_hectares) FILTER (a.farm_id IS NOT NULL AND area_hectares > 0), 0)::BIGINT
        AS hectares_under_alert
FROM daily_soil_moisture d
JOIN clean_farms f ON f.farm_id = d.farm_id
LEFT JOIN low_moisture_alerts a
    ON a.farm_id = d.farm_id AND d.date BETWEEN a.start_date AND end_date
GROUP BY ALL
