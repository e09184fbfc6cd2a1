SELECT
    s.region, s.crop_type,
    count(*) AS pairs,
    avg(s.mean) AS avg_moisture,
    avg(t.mean) AS avg_temperature,
    CASE
        WHEN count(DISTINCT s.mean) > 1 AND count(DISTINCT t.mean) > 1 THEN corr(s.mean, t.mean)
    END AS correlation
FROM finite_days s
JOIN finite_days t USING (farm_id, date)
WHERE s.sensor_type = 'SoilMoisture' AND t.sensor_type = 'Temperature'
GROUP BY ALL
