SELECT * FROM parse_readings
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY src_row) = 1
