-- Every text cell of the two raw tables, null if it is missing.
WITH cells AS (
    SELECT 'farms' AS table_name, column_name, cell
    FROM farms UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (farm_id, region, crop_type, area_hectares, owner_name, start_date)
    )
    UNION ALL
    SELECT 'sensor_readings', column_name, cell
    FROM sensor_readings UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (reading_id, farm_id, sensor_type, reading_value, reading_ts)
    )
)
SELECT table_name, column_name, CASE WHEN cell NOT IN (FROM missing_tokens) THEN cell END AS cell
FROM cells
