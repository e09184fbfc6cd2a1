SELECT
    r.*,
    CASE
        WHEN reading_value < min_value AND NOT isnan(min_value) THEN 'below'
        WHEN reading_value > max_value AND NOT isnan(max_value) THEN 'above'
    END AS side,
    CASE side WHEN 'below' THEN min_value ELSE max_value END AS limit_value
FROM clean_readings r
JOIN sensor_limits l ON l.sensor_type = r.sensor_type
WHERE side IS NOT NULL
