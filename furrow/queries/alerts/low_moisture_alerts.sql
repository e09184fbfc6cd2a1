SELECT
    farm_id, s.start_date, end_date, consecutive_days,
    round_even(mean_moisture * 100, 0) / 100 AS avg_moisture,
    region, crop_type,
    CASE WHEN mean_moisture < 20 THEN 'CRITICAL' ELSE 'WARNING' END AS severity
FROM dry_spells s
JOIN clean_farms USING (farm_id)
WHERE qualifies
