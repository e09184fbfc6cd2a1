SELECT * FROM dedup_readings WHERE reading_value IS NOT NULL AND reading_ts IS NOT NULL
