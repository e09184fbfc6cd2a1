SELECT
    region,
    count(*) AS alerts,
    count(*) FILTER (severity = 'CRITICAL') AS critical_alerts,
    count(*) FILTER (severity = 'WARNING') AS warning_alerts,
    count(DISTINCT farm_id) AS farms_with_alerts,
    row_number() OVER (ORDER BY count(*) DESC, region)::INT AS position
FROM low_moisture_alerts
GROUP BY region
