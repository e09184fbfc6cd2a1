SELECT
    farm_id,
    date_trunc('month', date)::DATE AS month_start,
    count(*) AS observed_days,
    avg(mean) AS avg_moisture,
    regr_slope(mean, day(date)) AS slope_per_day
FROM finite_days
WHERE sensor_type = 'SoilMoisture'
GROUP BY ALL
HAVING count(*) >= 2
