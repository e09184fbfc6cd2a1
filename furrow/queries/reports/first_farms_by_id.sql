SELECT * FROM readings_per_farm ORDER BY farm_id LIMIT 10
