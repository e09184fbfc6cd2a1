WITH time_parts AS (
    SELECT *, regexp_extract(
        regexp_replace(replace(reading_ts, '20023', '2023'), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'),
        '^ ?(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}) ?$', ['d', 'm', 'y', 'h', 'n']
    ) AS part
    FROM sensor_readings
)
SELECT
    src_row,
    CASE WHEN reading_id NOT IN (FROM missing_tokens) THEN reading_id END AS reading_id,
    CASE WHEN farm_id NOT IN (FROM missing_tokens) THEN farm_id END AS farm_id,
    CASE
        WHEN sensor_type = 'SoilM' THEN 'SoilMoisture'
        WHEN sensor_type NOT IN (FROM missing_tokens) THEN sensor_type
    END AS sensor_type,
    TRY_CAST(regexp_extract(
        reading_value,
        '(?i)^[\t-\r ]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[\t-\r ]*$', 1
    ) AS DOUBLE) AS reading_value,
    CASE
        WHEN TRY_CAST(part.y AS INT) BETWEEN 1677 AND 2262 AND TRY_CAST(part.h AS INT) < 24
        THEN try_strptime(concat_ws(' ', part.d, part.m, part.y, part.h, part.n), '%d %m %Y %H %M')
    END AS reading_ts
FROM time_parts
