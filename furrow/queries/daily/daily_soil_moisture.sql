SELECT * FROM daily_metrics WHERE sensor_type = 'SoilMoisture'
