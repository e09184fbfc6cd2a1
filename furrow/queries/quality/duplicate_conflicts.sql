WITH judged AS (
    SELECT *, reading_value IS NOT NULL AND reading_ts IS NOT NULL AS is_good FROM parse_readings
)
SELECT
    reading_id,
    count(*) AS copies,
    min(src_row) AS first_src_row,
    count(DISTINCT (farm_id, sensor_type, reading_value, reading_ts)) AS versions,
    bool_or(is_good) AND NOT arg_min(is_good, src_row) AS good_copy_lost
FROM judged
WHERE reading_id IS NOT NULL
GROUP BY reading_id
HAVING count(*) > 1
